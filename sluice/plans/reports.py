"""Operating reports: silent devices, lost records, failing web requests, link load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import text as T
from sluice.operators.stats import hour_text
from sluice.session import prepare_session, read_table

# ---------------------------------------------------------------- devices


def heartbeat(lines: DataFrame, devices: DataFrame, silent_hours: int = 12) -> DataFrame:
    """When each device last sent a line, its longest pause, and whether it is silent.

    Pauses are taken within each hour first and then between the hours of a
    device, so a device that sends a large share of all lines is spread over
    many tasks.
    """
    seen = lines.where("eqpt_ip IS NOT NULL").select(
        "eqpt_ip", F.unix_micros("collected_at").alias("at"), F.date_trunc("hour", "collected_at").alias("hour")
    )
    in_hour = Window.partitionBy("eqpt_ip", "hour").orderBy("at")
    hours = (
        seen.withColumn("pause", F.col("at") - F.lag("at").over(in_hour))
        .groupBy("eqpt_ip", "hour")
        .agg(F.count("*").alias("records"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("pause").alias("pause"))
    )
    between = F.col("first") - F.lag("last").over(Window.partitionBy("eqpt_ip").orderBy("hour"))
    sent = (
        hours.withColumn("pause", F.greatest("pause", between))
        .groupBy("eqpt_ip")
        .agg(F.sum("records").alias("records"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("pause").alias("pause"))
    )
    known = devices.where("eqpt_ip IS NOT NULL").select("eqpt_ip").distinct().withColumn("registered", F.lit(True))
    newest = lines.agg(F.unix_micros(F.max("collected_at"))).scalar()
    return sent.join(known, "eqpt_ip", "full").select(
        "eqpt_ip",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.timestamp_micros("first").alias("first_seen"),
        F.timestamp_micros("last").alias("last_seen"),
        F.floor(F.col("pause") / 1_000_000).cast("bigint").alias("longest_pause"),
        F.coalesce(F.col("last") < newest - F.lit(silent_hours * 3_600_000_000), F.lit(True)).alias("silent"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def device_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last line, longest pause and silence of every device that is registered or sends lines."""
    prepare_session(spark)
    return heartbeat(read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "devices"))


DEVICE_HEARTBEAT_SQL = """
WITH g AS (
  SELECT eqpt_ip, collected_at,
         epoch_us(collected_at) - lag(epoch_us(collected_at)) OVER (PARTITION BY eqpt_ip ORDER BY collected_at) AS pause
  FROM log_lines WHERE eqpt_ip IS NOT NULL
), s AS (
  SELECT eqpt_ip, count(*) AS records, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
         max(pause) // 1000000 AS longest_pause
  FROM g GROUP BY eqpt_ip
), d AS (SELECT DISTINCT eqpt_ip FROM devices WHERE eqpt_ip IS NOT NULL)
SELECT coalesce(s.eqpt_ip, d.eqpt_ip) AS eqpt_ip, coalesce(records, 0) AS records, first_seen, last_seen, longest_pause,
       coalesce(last_seen < (SELECT max(collected_at) FROM log_lines) - INTERVAL 12 HOUR, TRUE) AS silent,
       d.eqpt_ip IS NOT NULL AS registered
FROM s FULL JOIN d ON s.eqpt_ip = d.eqpt_ip
"""

# ---------------------------------------------------------------- losses


def delivery_losses(reports: DataFrame) -> DataFrame:
    """Records read and not sent per day, job and sink; a report sent twice counts once.

    Entries without a count on either side are left out of the sums and counted
    as ``incomplete``.
    """
    once = reports.select("node", "job", "reported_at", "read_count", "sinks").distinct()
    entries = once.select(F.to_date("reported_at").alias("day"), "job", "read_count", F.explode("sinks").alias("sink"))
    whole = F.col("read_count").isNotNull() & F.col("sink.sent").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(whole, F.col(c))), F.lit(0)).cast("bigint")
    sums = entries.groupBy("day", "job", F.coalesce("sink.sink_type", F.lit("")).alias("sink_type")).agg(
        total("read_count").alias("read_total"), total("sink.sent").alias("sent_total"), F.count_if(~whole).alias("incomplete")
    )
    lost = F.col("read_total") - F.col("sent_total")
    return sums.select("day", "job", "sink_type", "read_total", "sent_total", lost.alias("lost"), "incomplete")


def delivery_loss_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What collectors read against what they delivered, per day, job and sink."""
    prepare_session(spark)
    return delivery_losses(read_table(spark, data_dir, "collector_reports"))


DELIVERY_LOSS_SQL = """
WITH r AS (SELECT DISTINCT node, job, reported_at, read_count, sinks FROM collector_reports),
e AS (SELECT CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS day, job, read_count, unnest(sinks) AS s FROM r),
x AS (SELECT day, job, coalesce(s.sink_type, '') AS sink_type, read_count, s.sent AS sent,
             read_count IS NOT NULL AND s.sent IS NOT NULL AS whole FROM e),
t AS (
  SELECT day, job, sink_type, coalesce(sum(read_count) FILTER (WHERE whole), 0)::BIGINT AS read_total,
         coalesce(sum(sent) FILTER (WHERE whole), 0)::BIGINT AS sent_total, count(*) FILTER (WHERE NOT whole) AS incomplete
  FROM x GROUP BY ALL
)
SELECT day, job, sink_type, read_total, sent_total, read_total - sent_total AS lost, incomplete FROM t
"""

# ---------------------------------------------------------------- web access

# Address, two words, [time], "METHOD target PROTOCOL", status, bytes, anything.
ACCESS_LINE = (
    r"^\S+ \S+ \S+ \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
    r' "\S+ (\S+) \S+" (\d{3}) (\d+|-)(?: [\s\S]*)?$'
)


def access_requests(lines: DataFrame) -> DataFrame:
    """Web access lines as ``at, path, status, bytes``; ``reject`` is 'form' for other lines.

    A line read again (same file and position) counts once. Lines are parsed
    before repeats are removed, so only the parsed fields are shuffled.
    """
    read = lines.select("source_path", "byte_offset", T.line_message("value").alias("message"))
    part = lambda i: F.regexp_extract("message", ACCESS_LINE, i)
    parsed = read.select(
        "source_path",
        "byte_offset",
        F.try_to_timestamp(F.nullif(part(1), F.lit("")), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("at"),
        F.substring_index(part(2), "?", 1).alias("path"),
        part(3).try_cast("int").alias("status"),
        F.coalesce(part(4).try_cast("bigint"), F.lit(0)).alias("bytes"),
    )
    return parsed.dropDuplicates(["source_path", "byte_offset"]).withColumn("reject", F.when(F.col("at").isNull(), "form"))


def _access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "log_lines").where("job = 'web-access'")


def web_access_errors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, client and server errors and bytes per hour of the request and path."""
    good = access_requests(_access_lines(spark, data_dir)).where("reject IS NULL")
    return good.groupBy(hour_text("at").alias("hour"), "path").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.sum("bytes").alias("bytes"),
    )


def web_access_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web access lines of another form, by file and position."""
    bad = access_requests(_access_lines(spark, data_dir)).where("reject IS NOT NULL")
    return bad.select("source_path", "byte_offset", "reject")


WEB_ACCESS_ERRORS_SQL = r"""
WITH l AS (
  SELECT DISTINCT source_path, byte_offset, decode(unhex(regexp_replace(hex(value), '(0D)?0A$', ''))) AS m
  FROM log_lines WHERE job = 'web-access'
), p AS (
  SELECT regexp_extract(m, '^\S+ \S+ \S+ \[([^\]]+)\] "\S+ (\S+) \S+" (\d{3}) (\d+|-)( .*)?$',
                        ['seen', 'target', 'status', 'bytes', 'rest']) AS f FROM l
), t AS (
  SELECT try_strptime(f.seen, '%d/%b/%Y:%H:%M:%S %z') AS seen, split_part(f.target, '?', 1) AS path,
         TRY_CAST(f.status AS INTEGER) AS status, coalesce(TRY_CAST(f.bytes AS BIGINT), 0) AS bytes FROM p WHERE f.seen <> ''
)
SELECT strftime(seen AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour, path, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, sum(bytes)::BIGINT AS bytes
FROM t WHERE seen IS NOT NULL GROUP BY ALL
"""

# ---------------------------------------------------------------- interfaces

# Octets received and sent per interface (the interface number follows), and the time since the agent started.
OCTET_COUNTERS = {"in": ".1.3.6.1.2.1.2.2.1.10.", "out": ".1.3.6.1.2.1.2.2.1.16."}
UPTIME = ".1.3.6.1.2.1.1.3.0"
COUNTER_SIZE = 1 << 32


def traffic_rates(varbinds: DataFrame) -> DataFrame:
    """Traffic of every interface between one poll and the next.

    Counters wrap at 32 bits. An agent whose uptime fell has restarted, so the
    interval has no rate. Each poll is put together first (a group of one
    poll's answers), then each counter is compared with its previous poll.
    """
    oid = F.col("oid")
    direction, index = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, prefix in OCTET_COUNTERS.items():
        direction = F.when(F.startswith(oid, F.lit(prefix)), name).otherwise(direction)
        index = F.when(F.startswith(oid, F.lit(prefix)), F.substring(oid, len(prefix) + 1, 1 << 20)).otherwise(index)
    answers = varbinds.where(F.col("num").isNotNull()).select(
        "agent", "polled_at", "num", direction.alias("direction"), index.alias("if_index"), (oid == UPTIME).alias("uptime")
    )
    polls = answers.where("uptime OR direction IS NOT NULL").groupBy("agent", "polled_at").agg(
        F.max(F.when(F.col("uptime"), F.col("num"))).alias("up"),
        F.collect_set(F.when(F.col("direction").isNotNull(), F.struct("if_index", "direction", "num"))).alias("counters"),
    )
    counters = polls.select("agent", "polled_at", "up", F.inline("counters"))
    series = Window.partitionBy("agent", "if_index", "direction").orderBy("polled_at")
    before: Column = F.lag(F.struct("polled_at", "up", "num")).over(series)
    pairs = counters.withColumn("before", before).where("before IS NOT NULL")
    grown = F.col("num") - F.col("before.num")
    octets = F.when(grown < 0, grown + COUNTER_SIZE).otherwise(grown).cast("bigint")
    restarted = F.coalesce(F.col("up") < F.col("before.up"), F.lit(False))
    timed = pairs.select(
        "agent",
        "if_index",
        "direction",
        "polled_at",
        ((F.unix_micros("polled_at") - F.unix_micros("before.polled_at")) / 1_000_000).alias("seconds"),
        F.when(~restarted, octets).alias("octets"),
    )
    return timed.withColumn("bits_per_second", F.try_divide(F.col("octets") * 8, F.col("seconds")))


def interface_traffic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bits per second of every polled interface and direction."""
    prepare_session(spark)
    return traffic_rates(read_table(spark, data_dir, "varbinds"))


INTERFACE_TRAFFIC_SQL = r"""
WITH v AS (SELECT DISTINCT agent, oid, polled_at, num FROM varbinds WHERE num IS NOT NULL),
c AS (
  SELECT v.agent, regexp_extract(v.oid, '^\.1\.3\.6\.1\.2\.1\.2\.2\.1\.1[06]\.(.*)$', 1) AS if_index,
         CASE WHEN v.oid LIKE '.1.3.6.1.2.1.2.2.1.10.%' THEN 'in' ELSE 'out' END AS direction,
         v.polled_at, v.num, u.num AS up
  FROM v LEFT JOIN v u ON u.agent = v.agent AND u.polled_at = v.polled_at AND u.oid = '.1.3.6.1.2.1.1.3.0'
  WHERE v.oid LIKE '.1.3.6.1.2.1.2.2.1.10.%' OR v.oid LIKE '.1.3.6.1.2.1.2.2.1.16.%'
), b AS (
  SELECT *, lag(polled_at) OVER w AS t0, lag(num) OVER w AS n0, lag(up) OVER w AS u0 FROM c
  WINDOW w AS (PARTITION BY agent, if_index, direction ORDER BY polled_at)
), d AS (
  SELECT agent, if_index, direction, polled_at, (epoch_us(polled_at) - epoch_us(t0)) / 1000000 AS seconds,
         CASE WHEN coalesce(up < u0, FALSE) THEN NULL
              ELSE CAST(num - n0 + CASE WHEN num < n0 THEN 4294967296 ELSE 0 END AS BIGINT) END AS octets
  FROM b WHERE t0 IS NOT NULL
)
SELECT agent, if_index, direction, polled_at, seconds, octets, octets * 8 / seconds AS bits_per_second FROM d
"""


def billed_traffic(rates: DataFrame, percent: int = 95) -> DataFrame:
    """The traffic by which each interface is billed per month: a percentile of its rates, the busier direction's.

    The percentile is one of the rates, the smallest that at least ``percent`` of
    them don't exceed. Rates are already partitioned by interface and direction,
    so only one row per month and direction is shuffled.
    """
    month = F.date_format("polled_at", "yyyy-MM").alias("month")
    known = rates.where("bits_per_second IS NOT NULL").select("agent", "if_index", "direction", month, "bits_per_second")
    series = Window.partitionBy("agent", "if_index", "direction", "month")
    ranked = known.select(
        "*", F.row_number().over(series.orderBy("bits_per_second")).alias("place"), F.count("*").over(series).alias("n")
    )
    wanted = ranked.where((F.col("place") * 100 >= F.col("n") * percent) & ((F.col("place") - 1) * 100 < F.col("n") * percent))
    rate = lambda direction: F.max(F.when(F.col("direction") == direction, F.col("bits_per_second")))
    return wanted.groupBy("agent", "if_index", "month").agg(
        rate("in").alias(f"in_{percent}th"), rate("out").alias(f"out_{percent}th"),
        F.max("bits_per_second").alias("billed"), F.sum("n").alias("rates"),
    )


def interface_billing_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """95th percentile of the traffic of every interface per month."""
    return billed_traffic(interface_traffic_rates(spark, data_dir))


INTERFACE_BILLING_SQL = f"""
WITH r AS ({INTERFACE_TRAFFIC_SQL}), s AS (
  SELECT agent, if_index, strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS rates,
         list_sort(list(bits_per_second) FILTER (WHERE direction = 'in')) AS i,
         list_sort(list(bits_per_second) FILTER (WHERE direction = 'out')) AS o
  FROM r WHERE bits_per_second IS NOT NULL GROUP BY ALL
), p AS (
  SELECT *, i[(95 * len(i) + 99) // 100] AS in_95th, o[(95 * len(o) + 99) // 100] AS out_95th FROM s
)
SELECT agent, if_index, month, in_95th, out_95th, greatest(in_95th, out_95th) AS billed, rates FROM p
"""
