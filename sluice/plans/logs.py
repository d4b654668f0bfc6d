"""Jobs over landed log lines: envelopes, rejects, tags, enrichment and counts.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; writers live in ``sluice.sinks``. The
whole chain from the Parquet scan to the aggregate is JVM-side expressions, so
it runs as a few whole-stage-codegen stages, with a shuffle only where a job
groups or joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import text as T
from sluice.functions import wire
from sluice.functions.times import with_event_time
from sluice.operators import enrich, filters, stats, transforms
from sluice.operators.envelope import ENVELOPE_FIELDS, envelope
from sluice.session import prepare_session, read_table

# File names the folder reader takes: an unanchored match of this pattern on
# the base name.
FOLDER_NAME_PATTERN = r"\.(log|txt)$"
# Text that marks a debug record, which the standard rules discard.
DEBUG_MARKER = 'level":"debug'


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "log_lines")


def log_envelopes(lines: DataFrame) -> DataFrame:
    """Landed lines as envelopes: message is the UTF-8 line without its terminator."""
    return envelope(
        lines,
        message=T.line_message("value"),
        collect_time="collected_at",
        collect_ip="collector_ip",
        eqpt_ip="eqpt_ip",
    )


def standard_rejects(records: DataFrame) -> DataFrame:
    """The collector's rules, first broken rule wins: blank, oversize, discarded."""
    records = filters.drop_blank(records, "message", "blank")
    records = filters.limit_size(records, T.line_bytes("value"), T.MAX_RECORD_BYTES, "oversize")
    return filters.contains_discard(records, DEBUG_MARKER, "message", "discarded")


def base_name(path) -> F.Column:
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def folder_filter(lines: DataFrame, pattern: str = FOLDER_NAME_PATTERN, path: str = "source_path") -> DataFrame:
    """Keep lines of files whose base name has a match of ``pattern``."""
    return lines.filter(base_name(path).rlike(pattern))


# ---------------------------------------------------------------- counts


def hourly_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read per job and hour, blank, oversize and replayed lines included."""
    return stats.hourly_in(log_lines(spark, data_dir), "collected_at", ("job",)).select(
        "job", "hour", "records_in"
    )


def hourly_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records per job, sink type and hour; every job feeds a file and a Kafka sink."""
    records = standard_rejects(log_envelopes(log_lines(spark, data_dir)))
    return stats.hourly_out(records, ("file", "kafka"), "collected_at", ("job",)).select(
        "job", "sink_type", "hour", "records_out"
    )


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its outcome: accepted, or the first rule it broke."""
    records = standard_rejects(log_envelopes(log_lines(spark, data_dir)))
    return records.select(
        "line_id", F.col("_error").isNull().alias("accepted"), F.col("_error").alias("reason")
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the standard rules: rejected lines with their reason."""
    records = standard_rejects(log_envelopes(log_lines(spark, data_dir)))
    return filters.rejected(records).select("line_id", "job", "source_path", "byte_offset", F.col("_error").alias("reason"))


# ---------------------------------------------------------------- tags


def regex_tag(spark: SparkSession, data_dir: str, pattern: str = "error") -> DataFrame:
    """Match flag per line for an unanchored pattern, and its negation."""
    records = log_envelopes(log_lines(spark, data_dir))
    tagged = filters.regex_tag(records, pattern, negate=False)
    return tagged.select(
        "line_id",
        F.col("collect_expmatch").alias("flag"),
        (~F.col("collect_expmatch")).alias("flag_negated"),
    )


def regex_discard(spark: SparkSession, data_dir: str, pattern: str = '"level":"debug"') -> DataFrame:
    """Which app-json lines a discard rule keeps, plain and negated; the flag stays true."""
    lines = log_lines(spark, data_dir).filter(F.col("job") == "app-json")
    records = log_envelopes(lines)
    plain = filters.regex_discard(records, pattern, negate=False, reason="discarded")
    both = filters.regex_discard(
        plain.withColumnRenamed("_error", "_error_plain"), pattern, negate=True, reason="discarded"
    )
    return both.select(
        "line_id",
        F.col("_error_plain").isNull().alias("kept"),
        F.col("_error").isNull().alias("kept_negated"),
        "collect_expmatch",
    )


def label_records(spark: SparkSession, data_dir: str, key: str = "site.zone rack",
                  value: str = "dc-east") -> DataFrame:
    """Constant label columns, one per piece of the label key."""
    labelled = transforms.label(log_lines(spark, data_dir), key, value)
    return labelled.select("line_id", *transforms.label_names(key))


# ---------------------------------------------------------------- enrichment


def vendor_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device attributes for every line by source address; unmatched lines keep nulls."""
    lines = log_lines(spark, data_dir).select("line_id", "eqpt_ip")
    enriched, _ = enrich.vendor_enrich(lines, read_table(spark, data_dir, "devices"))
    return enriched.select("line_id", "eqpt_ip", *enrich.DEVICE_FIELDS)


def duplicate_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device addresses registered more than once (a configuration error)."""
    prepare_session(spark)
    _, dupes = enrich.device_dimension(read_table(spark, data_dir, "devices"))
    return dupes


def device_errors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and vendor: lines read, delivered, and delivered with an error tag."""
    records = standard_rejects(log_envelopes(log_lines(spark, data_dir)))
    records = filters.regex_tag(records, "error")
    enriched, _ = enrich.vendor_enrich(
        records.select("collected_at", "eqpt_ip", "_error", "collect_expmatch"),
        read_table(spark, data_dir, "devices"),
    )
    return stats.delivery_counts(
        enriched, [stats.hour_text("collected_at").alias("hour"), "vendor"]
    ).select("hour", "vendor", "records_in", "delivered", "errors")


def device_documents(records: DataFrame, devices: DataFrame) -> DataFrame:
    """Envelopes with the attributes of their device as one JSON document each, nulls left out."""
    enriched, _ = enrich.vendor_enrich(records, devices)
    document = F.to_json(F.struct(*ENVELOPE_FIELDS, *enrich.DEVICE_FIELDS))
    return enriched.select("line_id", "_error", document.alias("document"))


# ---------------------------------------------------------------- folder job


def folder_records(lines: DataFrame) -> DataFrame:
    """The folder job's records: name filter, envelope, blank and size rejects."""
    records = log_envelopes(folder_filter(lines))
    records = filters.drop_blank(records, "message", "blank")
    return filters.limit_size(records, F.octet_length("message"), T.MAX_RECORD_BYTES, "oversize")


def folder_lines_to_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted folder records as wire JSON, with the hour used for the output path."""
    records = filters.accepted(folder_records(log_lines(spark, data_dir)))
    return records.select(
        "line_id",
        "job",
        "message",
        "collect_time",
        "collect_ip",
        "eqpt_ip",
        "collect_expmatch",
        wire.to_wire_json(records).alias("wire_json"),
        stats.hour_text("collected_at").alias("hour"),
    )


def envelope_with_prefix(spark: SparkSession, data_dir: str, key_prefix: str = " x_ ",
                         pattern: str = "DELETE") -> DataFrame:
    """db-audit envelopes tagged on the plain message, serialised with a key prefix."""
    lines = log_lines(spark, data_dir).filter(F.col("job") == "db-audit")
    records = filters.regex_tag(log_envelopes(lines), pattern)
    return records.select("line_id", wire.to_wire_json(records, key_prefix=key_prefix).alias("wire_json"))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """db-audit envelopes renamed into a target table's column order."""
    lines = log_lines(spark, data_dir).filter(F.col("job") == "db-audit")
    records = log_envelopes(lines)
    return transforms.map_columns(
        records,
        {"collect_time": "collect_time", "device": "eqpt_ip", "body": "message", "collector": "collect_ip"},
        [("collect_time", "bigint"), ("device", "string"), ("body", "string"),
         ("collector", "string"), ("extra", "string")],
        keep=["line_id"],
    )


def to_delimited_hive(spark: SparkSession, data_dir: str) -> DataFrame:
    """web-access envelopes as pipe-delimited warehouse rows, message JSON-encoded."""
    lines = log_lines(spark, data_dir).filter(F.col("job") == "web-access")
    records = log_envelopes(lines)
    records = filters.reject_when(
        records, wire.has_delimiter("collect_ip") | wire.has_delimiter("eqpt_ip"), "delimiter"
    )
    return filters.accepted(records).select("line_id", wire.to_delimited("|", json_message=True).alias("row_text"))


def hive_text_rows(records: DataFrame) -> DataFrame:
    """The default five-text-column warehouse layout of accepted envelopes."""
    f = wire.delimited_fields(json_message=True)
    return records.select(
        "line_id",
        f[0].alias("collect_time"),
        f[1].alias("collect_ip"),
        f[2].alias("eqpt_ip"),
        f[3].alias("collect_expmatch"),
        f[4].alias("message"),
    )


def write_hive_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted fw-syslog records in the five-text-column layout."""
    lines = log_lines(spark, data_dir).filter(F.col("job") == "fw-syslog")
    return hive_text_rows(filters.accepted(standard_rejects(log_envelopes(lines))))


def gbk_records(lines: DataFrame) -> DataFrame:
    """legacy-gbk lines decoded from GBK, with the delivery rules of a delimited load."""
    records = envelope(
        lines,
        message=T.decode_gbk(T.strip_terminator("value")),
        collect_time="collected_at",
        collect_ip="collector_ip",
        eqpt_ip="eqpt_ip",
    )
    records = filters.drop_blank(records, "message", "blank")
    return filters.reject_when(records, wire.has_delimiter("message"), "delimiter")


def gbk_files_to_doris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded GBK lines as pipe-delimited envelope rows with their load day."""
    lines = log_lines(spark, data_dir).filter(F.col("job") == "legacy-gbk")
    records = filters.accepted(gbk_records(lines))
    return records.select(
        "line_id",
        F.to_date("collected_at").alias("day"),
        wire.to_delimited("|", json_message=False).alias("row_text"),
    )


# ---------------------------------------------------------------- text functions


def unescape_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """app-json messages with unicode escapes and angle-bracket entities expanded."""
    lines = log_lines(spark, data_dir).filter(F.col("job") == "app-json")
    return lines.select("line_id", T.unescape_unicode(T.line_message("value")).alias("text"))


# Where each job writes the time stamp inside its lines.
def time_text_of(job: F.Column, message: F.Column) -> F.Column:
    return (
        F.when(job == "fw-syslog", F.regexp_extract(message, r"^[^>]*>(.*?) fw", 1))
        .when(job == "app-json", F.get_json_object(message, "$.ts"))
        .when(job == "web-access", F.regexp_extract(message, r"\[([^\]]*)\]", 1))
        .when(job == "db-audit", F.regexp_extract(message, r"^(.*?) user=", 1))
        .when(job == "k8s-events", F.regexp_extract(message, r"ts=(\S*)", 1))
    )


def parse_time(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Event time of each line, parsed with the first layout that fits."""
    jobs = ["fw-syslog", "app-json", "web-access", "db-audit", "k8s-events"]
    lines = log_lines(spark, data_dir).filter(F.col("job").isin(jobs))
    staged = lines.select("line_id", "job", T.line_message("value").alias("message"))
    staged = staged.select("line_id", F.nullif(time_text_of(F.col("job"), F.col("message")), F.lit("")).alias("stamp"))
    return with_event_time(staged, "stamp", "event_time", tz).select("line_id", "event_time")


# ---------------------------------------------------------------- masking


def mask_fields(spark: SparkSession, data_dir: str, keys=("phone", "card"),
                sign_key: str = "k3y-for-masking!") -> DataFrame:
    """app-json JSON lines with chosen top-level fields AES-encrypted."""
    lines = log_lines(spark, data_dir).filter(F.col("job") == "app-json")
    text = T.line_message("value")
    parsed = lines.select("line_id", F.from_json(text, "map<string,string>").alias("message"))
    parsed = parsed.filter(F.col("message").isNotNull())
    masked = transforms.mask_fields(parsed, list(keys), sign_key, "message")
    wanted = F.array(*[F.lit(k) for k in keys])
    return masked.select(
        "line_id",
        F.map_filter("message", lambda k, v: F.array_contains(wanted, k) & v.isNotNull()).alias("masked"),
        F.map_filter("message", lambda k, v: ~(F.array_contains(wanted, k) & v.isNotNull())).alias("kept"),
    )


# ---------------------------------------------------------------- ranges and unions


def range_slice(spark: SparkSession, data_dir: str, start: str = "2026-03-05 00:00:00",
                end: str = "2026-03-06 00:00:00", key_skip: int = 1000, batch: int = 500) -> DataFrame:
    """Lines in an inclusive time range or a half-open line-id range."""
    lines = log_lines(spark, data_dir)
    # The key range starts a fixed distance past the smallest key, taken as a
    # scalar subquery (one small aggregate job) rather than a driver round trip.
    lo = lines.agg(F.min("line_id") + F.lit(key_skip)).scalar()
    in_time = filters.in_range(
        F.col("collected_at"), F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"), True
    )
    in_key = (F.col("line_id") >= lo) & (F.col("line_id") < lo + F.lit(batch))
    return lines.select(
        "line_id", in_time.alias("in_time_range"), in_key.alias("in_key_range")
    ).filter(F.col("in_time_range") | F.col("in_key_range"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines and socket payloads merged by column name, nothing deduplicated."""
    lines = log_lines(spark, data_dir).select(
        F.lit("log_lines").alias("source_table"),
        T.line_message("value").alias("message"),
        "eqpt_ip",
        F.col("collected_at").alias("time"),
    )
    payloads = read_table(spark, data_dir, "payloads").select(
        F.lit("payloads").alias("source_table"),
        F.col("payload").alias("message"),
        "peer",
        F.col("received_at").alias("time"),
    )
    from sluice.operators.paging import union_sources as union

    return union([lines, payloads]).select("source_table", "message", "eqpt_ip", "peer", "time")


# ---------------------------------------------------------------- socket payloads


def socket_syslog_to_rolling_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed non-empty lines of captured syslog payloads, with their source and date folder."""
    from sluice.operators.payloads import peer_address, split_payloads

    prepare_session(spark)
    payloads = read_table(spark, data_dir, "payloads")
    lines = split_payloads(payloads, by_line=True)
    return lines.select(
        "peer",
        peer_address("peer").alias("source"),
        "received_at",
        "line_no",
        "message",
        F.date_format("received_at", "yyyy-MM-dd").alias("date"),
    )


# ---------------------------------------------------------------- statements of the results in SQL
# Used by the tests as independent statements of what some of the jobs return.

RECORDS_READ_PER_JOB_HOUR_SQL = """
SELECT job, strftime(collected_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour, count(*) AS records_in
FROM log_lines GROUP BY ALL
"""

DEVICE_ATTRIBUTES_PER_LINE_SQL = """
WITH d AS (
  SELECT eqpt_ip, any_value(vendor) AS vendor, any_value(dev_type) AS dev_type, any_value(product) AS product,
         any_value(eqpt_name) AS eqpt_name, any_value(eqpt_device_type) AS eqpt_device_type
  FROM devices GROUP BY eqpt_ip HAVING count(*) = 1
)
SELECT l.line_id, l.eqpt_ip, d.vendor, d.dev_type, d.product, d.eqpt_name, d.eqpt_device_type
FROM log_lines l LEFT JOIN d ON l.eqpt_ip = d.eqpt_ip
"""

LINES_IN_TIME_OR_KEY_RANGE_SQL = """
WITH b AS (SELECT min(line_id) + 1000 AS lo FROM log_lines),
s AS (
  SELECT line_id,
         collected_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND collected_at <= TIMESTAMPTZ '2026-03-06 00:00:00+00'
           AS in_time_range,
         line_id >= b.lo AND line_id < b.lo + 500 AS in_key_range
  FROM log_lines, b
)
SELECT * FROM s WHERE in_time_range OR in_key_range
"""

LABELS_PER_LINE_SQL = "SELECT line_id, 'dc-east' AS site, 'dc-east' AS zone, 'dc-east' AS rack FROM log_lines"

# The collector rules stated on the line's hex text (DuckDB cannot decode UTF-8
# with replacement). Matches are anchored to whole bytes. White space is the
# Unicode White_Space set in UTF-8: U+0009..000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000..200A, U+2028, U+2029, U+202F, U+205F, U+3000. The needles
# are ASCII, so a byte match equals a match in the decoded text.
_LINE_RULES_CTE = """
WITH l AS (
  SELECT *, regexp_replace(hex(value), '(0D)?0A$', '') AS h FROM log_lines
), r AS (
  SELECT *, CASE
    WHEN regexp_full_match(h, '(09|0A|0B|0C|0D|20|C285|C2A0|E19A80|E2808[0-9A]|E280A8|E280A9|E280AF|E2819F|E38080)*')
      THEN 'blank'
    WHEN length(h) / 2 > 2097152 THEN 'oversize'
    WHEN regexp_matches(h, '^(..)*?6C6576656C223A226465627567') THEN 'discarded'
  END AS reason,
  regexp_matches(h, '^(..)*?6572726F72') AS flag
  FROM l
)
"""

LINE_OUTCOMES_SQL = _LINE_RULES_CTE + "SELECT line_id, reason IS NULL AS accepted, reason FROM r"

DELIVERED_PER_JOB_SINK_HOUR_SQL = _LINE_RULES_CTE + """
SELECT job, s.sink_type, strftime(collected_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour, count(*) AS records_out
FROM r, (VALUES ('file'), ('kafka')) AS s(sink_type)
WHERE reason IS NULL GROUP BY ALL
"""

ERRORS_PER_HOUR_VENDOR_SQL = _LINE_RULES_CTE + """
, d AS (SELECT eqpt_ip, any_value(vendor) AS vendor FROM devices GROUP BY eqpt_ip HAVING count(*) = 1)
SELECT strftime(r.collected_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour, d.vendor,
       count(*) AS records_in,
       count(*) FILTER (WHERE reason IS NULL) AS delivered,
       count(*) FILTER (WHERE reason IS NULL AND flag) AS errors
FROM r LEFT JOIN d ON r.eqpt_ip = d.eqpt_ip
GROUP BY ALL
"""

# Hex of 'error' and of '"level":"debug"', matched on whole bytes of the line.
LINE_FLAGS_SQL = """
WITH l AS (SELECT line_id, regexp_replace(hex(value), '(0D)?0A$', '') AS h FROM log_lines)
SELECT line_id, regexp_matches(h, '^(..)*?6572726F72') AS flag,
       NOT regexp_matches(h, '^(..)*?6572726F72') AS flag_negated
FROM l
"""

DEBUG_DISCARDS_SQL = """
WITH l AS (
  SELECT line_id, regexp_matches(regexp_replace(hex(value), '(0D)?0A$', ''), '^(..)*?226C6576656C223A226465627567')
           AS hit
  FROM log_lines WHERE job = 'app-json'
)
SELECT line_id, NOT hit AS kept, hit AS kept_negated, TRUE AS collect_expmatch FROM l
"""

# Socket payload lines: split on '\n', trimmed of Unicode white space (the
# White_Space set listed above), empty pieces dropped, positions kept.
SOCKET_LINES_SQL = r"""
WITH p AS (SELECT peer, received_at, string_split(payload, chr(10)) AS parts FROM payloads),
x AS (
  SELECT peer, received_at, unnest(parts) AS piece, unnest(range(0, len(parts))) AS line_no FROM p
), y AS (
  SELECT peer, received_at, CAST(line_no AS INTEGER) AS line_no,
         regexp_replace(piece, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS message
  FROM x
)
SELECT peer, regexp_replace(regexp_extract(peer, '^(.*):[^:]*$', 1), '^\[(.*)\]$', '\1') AS source,
       received_at, line_no, message, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS date
FROM y WHERE message <> ''
"""

# The line as UTF-8 text (these jobs' lines are valid UTF-8, which DuckDB's
# decode requires), collect time in whole epoch milliseconds.
_LINE_TEXT = "decode(unhex(regexp_replace(hex(value), '(0D)?0A$', '')))"

MAPPED_AUDIT_ROWS_SQL = f"""
SELECT line_id, epoch_us(collected_at) // 1000 AS collect_time, eqpt_ip AS device, {_LINE_TEXT} AS body,
       collector_ip AS collector, CAST(NULL AS VARCHAR) AS extra
FROM log_lines WHERE job = 'db-audit'
"""

DELIMITED_ACCESS_ROWS_SQL = f"""
SELECT line_id, concat_ws('|', strftime(collected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
       coalesce(collector_ip, ''), coalesce(eqpt_ip, ''), '1', to_json({_LINE_TEXT})::VARCHAR) AS row_text
FROM log_lines WHERE job = 'web-access'
  AND NOT (coalesce(collector_ip, '') SIMILAR TO '.*[|\\r\\n].*' OR coalesce(eqpt_ip, '') SIMILAR TO '.*[|\\r\\n].*')
"""

SYSLOG_TEXT_TABLE_ROWS_SQL = _LINE_RULES_CTE + """
SELECT line_id, strftime(collected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS collect_time,
       coalesce(collector_ip, '') AS collect_ip, coalesce(eqpt_ip, '') AS eqpt_ip, '1' AS collect_expmatch,
       to_json(decode(unhex(h)))::VARCHAR AS message
FROM r WHERE job = 'fw-syslog' AND reason IS NULL
"""
