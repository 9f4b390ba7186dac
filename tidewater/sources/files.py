"""Object-store files: listing by glob, CSV and JSON Lines records, quarantine.

A file definition names a bucket URL and a glob.  The listing keeps the files
whose path below the bucket URL matches the glob (``*`` and ``?`` stay inside
one directory, ``**/`` spans zero or more directories) and never reads file
contents.  Records are parsed from text lines with Spark's built-in string
and JSON functions; a line that does not parse is not dropped but kept, with
its file, line number and a reason, in a quarantine table.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BOM = "\ufeff"
# Comma outside double quotes: an even number of quotes follows it to the end of the line.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Instants as written in the CSV exports: 'YYYY-MM-DD HH:MM:SS+hh:mm' or ISO-8601 with Z.
_CSV_INSTANT = r"^\d{4}-\d{2}-\d{2}([ T])\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def glob_to_regex(glob: str) -> str:
    """A full-match regex for a file glob: ``*``, ``?`` within a directory, ``**/`` across them."""
    out, i = [], 0
    while i < len(glob):
        if glob.startswith("**/", i):
            out.append("(?:[^/]*/)*")
            i += 3
        elif glob.startswith("**", i):
            out.append(".*")
            i += 2
        elif glob[i] == "*":
            out.append("[^/]*")
            i += 1
        elif glob[i] == "?":
            out.append("[^/]")
            i += 1
        else:
            out.append(re.escape(glob[i]))
            i += 1
    return "^" + "".join(out) + "$"


def bucket_of(url: Column) -> Column:
    """``scheme://bucket`` of an object URL."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)", 1)


def select_files(objects: DataFrame, definitions: DataFrame) -> DataFrame:
    """Files each definition selects: ``definitions`` has ``spec_id, bucket_url, file_glob``.

    Objects join definitions on their bucket (an equi-join), then keep paths
    below the definition's URL that fully match its glob regex.
    """
    defs = definitions.select(
        "spec_id",
        F.regexp_replace("bucket_url", "/+$", "").alias("_base"),
        F.col("_regex"),
    ).withColumn("_bucket", bucket_of(F.col("_base")))
    objs = objects.withColumn("_bucket", bucket_of(F.col("object_url")))
    prefix = F.concat(F.col("_base"), F.lit("/"))
    joined = objs.join(defs, "_bucket").where(F.col("object_url").startswith(prefix))
    rel = F.substring(F.col("object_url"), F.length(prefix) + 1, 1 << 30)
    return joined.withColumn("relative_path", rel).where(F.expr("relative_path rlike _regex")).select(
        "spec_id",
        F.col("object_url").alias("file_url"),
        "relative_path",
        F.regexp_extract("relative_path", r"([^/]*)$", 1).alias("file_name"),
        "size_in_bytes",
        "modified_at",
    )


def list_files(spark: SparkSession, bucket_url: str, file_glob: str = "**/*") -> DataFrame:
    """List a real bucket or folder by glob, without reading file contents.

    Uses the binary file source with recursive lookup; the ``content`` column
    is never selected, so only metadata is read.  Spark skips empty files and
    names starting with ``_`` or ``.`` when listing this way.
    """
    base = bucket_url.rstrip("/")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    # Paths come back fully qualified (``file:/x``, ``s3a://b/x``); compare against the same form.
    qualified = str(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString())
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
        .select(F.col("path").alias("object_url"), F.col("length").alias("size_in_bytes"),
                F.col("modificationTime").alias("modified_at"))
    )
    defs = spark.createDataFrame([("", qualified, glob_to_regex(file_glob))],
                                 "spec_id string, bucket_url string, _regex string")
    return select_files(listed, defs).drop("spec_id")


# Spark reader and default options for each record format a file definition can name.
_READERS = {
    "csv": ("csv", {"header": "true", "escape": '"', "multiLine": "false"}),
    "jsonl": ("json", {}),
    "json": ("json", {}),
    "parquet": ("parquet", {}),
}


def file_records(spark: SparkSession, bucket_url: str, file_glob: str = "**/*", fmt: str = "csv",
                 schema=None, options: dict | None = None) -> DataFrame:
    """Rows inside the files a glob selects, each with its ``_file_url`` and ``_file_modified_at``.

    The listing (metadata only) gives the exact files, so the glob's
    ``**/`` semantics hold; Spark's own reader then splits and parses them in
    parallel.  Pass ``schema`` to avoid an inference pass over the data.
    """
    kind, defaults = _READERS[fmt.lower()]
    paths = [r["file_url"] for r in list_files(spark, bucket_url, file_glob).select("file_url").collect()]
    reader = spark.read.format(kind).options(**{**defaults, **(options or {})})
    if schema is not None:
        reader = reader.schema(schema)
    if not paths:
        if schema is None:
            raise ValueError(f"no files match {file_glob!r} below {bucket_url!r}")
        return spark.createDataFrame([], schema).withColumns({
            "_file_url": F.lit(None).cast("string"), "_file_modified_at": F.lit(None).cast("timestamp")})
    return reader.load(paths).withColumns({
        "_file_url": F.col("_metadata.file_path"), "_file_modified_at": F.col("_metadata.file_modification_time")})


def apply_bucket_credentials(spark: SparkSession, bucket_url: str, credentials: dict) -> None:
    """Set S3A options for one bucket only, so definitions with other keys do not interfere."""
    m = re.match(r"^s3a?://([^/]+)", bucket_url)
    if not m:
        return
    bucket = m.group(1)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    prefix = f"fs.s3a.bucket.{bucket}."
    conf.set(prefix + "access.key", str(credentials.get("access_key_id", "")))
    conf.set(prefix + "secret.key", str(credentials.get("secret_access_key", "")))
    if credentials.get("endpoint_url"):
        conf.set(prefix + "endpoint", str(credentials["endpoint_url"]))
    conf.set(prefix + "endpoint.region", str(credentials.get("region", "auto")))


# -- CSV ----------------------------------------------------------------------


def _csv_fields(line: Column) -> Column:
    return F.split(line, _CSV_SPLIT)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_header(lines: DataFrame) -> DataFrame:
    """The header of each file: its first line, byte-order mark removed, as a name array."""
    first = lines.where(F.col("line_no") == 1).select(
        "object_url", F.regexp_replace("line", f"^{BOM}", "").alias("_header"))
    return first.select("object_url", F.transform(_csv_fields(F.col("_header")), _unquote).alias("header"))


def parse_csv_lines(lines: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Typed rows of CSV lines by header name, plus a ``_reason`` for lines that do not parse.

    Fields are split by Spark's CSV parser (``from_csv``: quoted fields may
    hold commas and doubled quotes).  The field count comes from the commas
    left once quoted runs are removed, a linear scan.  ``columns`` lists
    ``(name, type)``; an empty field or a column the file lacks gives null.
    Reasons: ``open_quote``, ``field_count``, ``bad_value``.
    """
    headers = csv_header(lines)
    width = (headers.agg(F.max(F.size("header")).alias("w")).first()["w"] or 0) + 1
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    j = body.join(headers, "object_url")
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = F.from_csv(F.col("line"), schema, {"escape": '"', "mode": "PERMISSIVE"})
    outside_quotes = F.regexp_replace("line", '"[^"]*"', "")
    field_count = F.size(F.split(outside_quotes, ",", -1))
    odd_quotes = (F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))) % 2 == 1

    def typed_row(x: Column) -> Column:
        # Inside the lambda the parsed line is a variable: it is computed once per line,
        # however often the typed columns and the reject reason refer to it.
        fields = F.array(*[x["p"][f"_c{i}"] for i in range(width)])
        out, bad = [], F.lit(False)
        for name, dtype in columns:
            pos = F.array_position(x["h"], F.lit(name)).cast("int")
            raw = F.when(pos > 0, F.try_element_at(fields, pos))
            raw = F.when(raw != "", raw)
            if dtype == "timestamp":
                val = F.when(raw.rlike(_CSV_INSTANT), raw.try_cast("timestamp"))
            elif dtype == "string":
                val = raw
            else:
                val = raw.try_cast(dtype)
            bad = bad | (raw.isNotNull() & val.isNull())
            out.append(val.alias(name))
        reason = (
            F.when(x["odd"], F.lit("open_quote"))
            .when(x["n"] != F.size(x["h"]), F.lit("field_count"))
            .when(bad, F.lit("bad_value"))
        )
        return F.struct(reason.alias("_reason"), *out)

    one = F.array(F.struct(parsed.alias("p"), F.col("header").alias("h"), odd_quotes.alias("odd"),
                           field_count.alias("n")))
    row = F.transform(one, typed_row)[0]
    return j.select("object_url", "line_no", "line", row.alias("_row")).select(
        "object_url", "line_no", "line", "_row.*")


# -- JSON Lines -----------------------------------------------------------------


def parse_jsonl_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Non-empty lines parsed as JSON; ``_reason`` is ``not_json_object`` when a line is not an object.

    ``keep`` names further columns of the lines to carry along.
    """
    body = lines.where(F.col("line") != "")
    v = F.try_parse_json("line")
    is_obj = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    return body.select("object_url", "line_no", "line", *keep, v.alias("_v"),
                       F.when(~is_obj | v.isNull(), F.lit("not_json_object")).alias("_reason"))


def scan_records(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Scan records typed from parsed JSON Lines: ``weightKg`` text goes to a typed sibling."""
    v = F.col("_v")
    weight = F.try_variant_get(v, "$.weightKg", "variant")
    wtype = F.schema_of_variant(weight)
    is_number = wtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | wtype.startswith("DECIMAL")
    return parsed.where(F.col("_reason").isNull()).select(
        "object_url", "line_no", *keep,
        F.try_variant_get(v, "$.shipmentId", "bigint").alias("shipment_id"),
        F.try_variant_get(v, "$.status", "string").alias("status"),
        F.try_variant_get(v, "$.scannedAt", "string").try_cast("timestamp").alias("scanned_at"),
        F.try_variant_get(v, "$.scan.hub", "string").alias("hub"),
        F.try_variant_get(v, "$.scan.seq", "bigint").alias("seq"),
        F.when(is_number, F.try_variant_get(weight, "$", "double")).alias("weight_kg"),
        F.when(wtype == "STRING", F.try_variant_get(weight, "$", "string")).alias("weight_kg__v_string"),
    )


# -- bucket summaries -------------------------------------------------------------


def files_by_prefix(objects: DataFrame, bucket_url: str) -> DataFrame:
    """Files, bytes, empty and hidden files per top-level prefix and extension."""
    base = bucket_url.rstrip("/") + "/"
    rel = F.when(F.col("object_url").startswith(base), F.substring("object_url", len(base) + 1, 1 << 30))
    segs = F.split(rel, "/")
    name = F.try_element_at(segs, F.lit(-1))
    ext = F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))
    prefix = F.array_join(F.slice(segs, 1, 2), "/")
    hidden = name.startswith("_") | name.startswith(".")
    return objects.where(rel.isNotNull()).groupBy(prefix.alias("prefix"), ext.alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_in_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("size_in_bytes") == 0, 1)).alias("empty_files"),
        F.count(F.when(hidden, 1)).alias("hidden_files"),
    )


def header_versions(headers: DataFrame, order: Sequence[str]) -> DataFrame:
    """Schema versions as files with wider headers load one by one.

    ``headers`` has ``object_url``, ``header`` and the ``order`` columns.  A
    column name belongs to the first file (in ``order``) whose header holds
    it; every file that brings names not seen before opens a version.  The
    per-version table has at most as many rows as there are distinct names.
    """
    key = F.struct(*[F.col(c) for c in order])
    names = headers.select("object_url", key.alias("_ord"), F.posexplode("header").alias("_pos", "name"))
    first = names.groupBy("name").agg(F.min(F.struct("_ord", "object_url", "_pos")).alias("_f"))
    per_file = first.groupBy(F.col("_f._ord").alias("_ord"), F.col("_f.object_url").alias("first_object_url")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_f._pos").alias("p"), F.col("name")))).alias("_added")
    )
    w = Window.orderBy("_ord")
    return per_file.select(
        F.row_number().over(w).cast("int").alias("version"),
        "first_object_url",
        F.transform("_added", lambda x: x["name"]).alias("added"),
        F.sum(F.size("_added")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("column_count"),
    )
