"""Wording of common license notices, by the label they stand for.

Words between asterisks are names: a place without them is not this notice.
"""

_CREATIVE_COMMONS = {
    "cc-by": ("BY", "Attribution"),
    "cc-by-nc": ("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd": ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "cc-by-nc-sa": ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd": ("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": ("BY-SA", "Attribution-ShareAlike"),
}
_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

NOTICES: dict[str, list[str]] = {
    "agpl": [
        "licensed under the GNU *Affero* General Public License, version 3",
        "under the terms of the GNU *Affero* General Public License as published by the Free Software Foundation",
    ],
    "apache": [
        "Licensed under the *Apache* License, Version 2.0",
        "Licensed under the *Apache* 2.0 License",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Licensed under the *BSD* License",
        "Licensed under the *BSD* 2-Clause License",
        "Licensed under the *BSD* 3-Clause License",
    ],
    "cc0": [
        "Licensed under *CC0* 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "gpl": [
        "licensed under the *GNU General Public* License, version 2",
        "licensed under the *GNU General Public* License, version 3",
        "Licensed under the *GPL* version 2",
        "Licensed under the *GPL* version 3",
        "under the terms of the *GNU General Public* License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "Licensed under the *ISC* License",
    ],
    "lgpl": [
        "licensed under the GNU *Lesser* General Public License, version 3",
        "under the terms of the GNU *Lesser* General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Released under the *MIT* License",
        "Licensed under the *MIT* License",
        "Distributed under the *MIT* License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0",
        "Licensed under the *Mozilla* Public License, version 2.0",
    ],
}
for _label, (_short, _long) in _CREATIVE_COMMONS.items():
    NOTICES[_label] = [
        text for version in _VERSIONS for text in (
            f"Licensed under *CC {_short}* {version}",
            f"licensed under a *Creative Commons {_long}* {version} International License",
            f"licensed under a *Creative Commons {_long}* {version} Unported License")]
