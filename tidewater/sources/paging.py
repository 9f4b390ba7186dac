"""How a page of an API names the next one, and where its records stand.

Used for resources whose definition names no paginator, both when pages are
fetched and when recorded ones are read.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote, urljoin, urlsplit, urlunsplit

#: The URL of a Link header's entry with relation ``next``, quoted or not, after any other parameters.
NEXT_LINK = re.compile(r"""<([^>]*)>(?:\s*;\s*(?!rel\s*=)[^;,"]*(?:"[^"]*")?)*\s*;\s*rel\s*=\s*(?:next\b|"(?:[^"]*\s)?next(?:\s[^"]*)?")""", re.I)
#: Where a body may name the next page's URL, in order of precedence.
NEXT_URLS = (("next",), ("links", "next"), ("next_url",), ("nextPage",))
TOKEN_FIELD, TOKEN_PARAMETER = "next_cursor", "cursor"


def next_page(url: str, link: str | None, body: Any) -> str | None:
    """The URL that follows the page at ``url``, or None after the last one.

    ``link`` is the ``Link`` header and ``body`` the decoded JSON.  URLs may be
    relative; a token goes into the parameter ``cursor`` of the page's own URL.
    """
    found = NEXT_LINK.search(link or "")
    if found and found[1]:
        return urljoin(url, found[1])
    if not isinstance(body, Mapping):
        return None
    for path in NEXT_URLS:
        value: Any = body
        for name in path:
            value = value.get(name) if isinstance(value, Mapping) else None
        if isinstance(value, str) and value:
            return urljoin(url, value)
    token = body.get(TOKEN_FIELD)
    if token in (None, "") or isinstance(token, (Mapping, list)):
        return None
    parts = urlsplit(url)
    kept = [p for p in parts.query.split("&") if p and p.split("=")[0] != TOKEN_PARAMETER]
    return urlunsplit(parts._replace(query="&".join([*kept, f"{TOKEN_PARAMETER}={quote(str(token), safe='')}"])))


def records_of(body: Any) -> list | None:
    """The records of a page: the body itself, or its one array of objects. None if there is no such array.

    An empty array counts only if no other holds objects.
    """
    if isinstance(body, list):
        return body
    if not isinstance(body, Mapping):
        return None
    arrays = [v for v in body.values() if isinstance(v, list) and all(isinstance(x, Mapping) for x in v)]
    full = [v for v in arrays if v]
    if len(full) > 1:
        return None
    return full[0] if full else arrays[0] if arrays else None
