"""Transfer-log analytics over ``fetch_attempts`` (one row per attempt).

The log is delivered at least once: a copy of a row repeats it in every
column, so deduplication is by ``attempt_id``. Per-URL questions shuffle once
on (run_id, url): the dedupe runs inside that partitioning (a hash
partitioning on (run_id, url) also clusters (run_id, url, attempt_id)), so
dedupe and the per-URL aggregate share one exchange. Per-host questions rely
on partial aggregation, so a hot host never lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urlferry.functions.attempts import attempt_kind, ended_at, error_signature, is_retryable
from urlferry.functions.urls import url_host
from urlferry.session import scratch_path
from urlferry.tables import read_table

ATTEMPT_COLUMNS = (
    "attempt_id", "run_id", "url", "attempt", "range_start", "started_at", "landed_at",
    "http_status", "content_length", "content_range", "bytes_received", "elapsed_ms",
    "error", "worker",
)

# DuckDB form of the attempt classification, for the reference statements.
KIND_SQL = """CASE WHEN http_status IN (404, 410) THEN 'not_found' WHEN http_status = 429 THEN 'throttled'
  WHEN http_status BETWEEN 500 AND 599 THEN 'server_error' WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
  WHEN contains(error, 'FileNotFoundException') THEN 'not_found' WHEN contains(error, 'ConnectException') THEN 'connect'
  WHEN contains(error, 'SocketTimeoutException') THEN 'timeout' WHEN contains(error, 'Premature EOF') THEN 'short_read'
  WHEN error IS NULL AND content_length IS NOT NULL AND bytes_received < content_length THEN 'short_read'
  WHEN error IS NULL AND (http_status IS NULL OR http_status BETWEEN 200 AND 299) THEN 'ok' ELSE 'other' END"""
DEDUPED_SQL = f"""d AS (SELECT DISTINCT * FROM fetch_attempts),
k AS (SELECT *, {KIND_SQL} AS kind FROM d)"""
HOST_SQL = r"""CASE WHEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*):', 1)) IN ('http','https','ftp')
  THEN lower(regexp_replace(regexp_extract(url, '^[^:]*://([^/?#]*)', 1), ':.*$', '')) END"""


def dedupe_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id; copies of a row are identical."""
    return log.dropDuplicates(["attempt_id"])


def classified(log: DataFrame) -> DataFrame:
    """Deduplicated attempts with ``kind`` and ``retryable``, without ``error``."""
    return dedupe_attempts(_with_kind(log)).withColumn("retryable", is_retryable("kind"))


def _with_kind(log: DataFrame) -> DataFrame:
    """Attempts with ``kind`` instead of ``error``, whose long texts then stay out of every shuffle."""
    return log.withColumn("kind", attempt_kind()).drop("error")


def _per_url(log: DataFrame) -> DataFrame:
    """Deduplicated attempts with ``kind``, partitioned on (run_id, url) for per-URL work."""
    return _with_kind(log).repartition("run_id", "url").dropDuplicates(["run_id", "url", "attempt_id"])


def attempt_dedupe(log: DataFrame, table_path: str | None = None) -> DataFrame:
    """The log without redelivered copies; written as a table when a path is given."""
    d = dedupe_attempts(log).select(*ATTEMPT_COLUMNS)
    if table_path is None:
        return d
    d.write.mode("errorifexists").parquet(table_path)
    return log.sparkSession.read.parquet(table_path)


def attempt_dedupe_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "fetch_attempts")
    return attempt_dedupe(log, scratch_path(spark, "attempts"))


ATTEMPT_DEDUPE_SQL = f"SELECT DISTINCT {', '.join(ATTEMPT_COLUMNS)} FROM fetch_attempts"


def attempt_classify(log: DataFrame) -> DataFrame:
    """Error kind and retryability of every attempt."""
    return classified(log).select("attempt_id", "kind", "retryable")


ATTEMPT_CLASSIFY_SQL = f"""WITH {DEDUPED_SQL}
SELECT attempt_id, kind, kind IN ('throttled','server_error','connect','timeout','short_read') AS retryable FROM k"""


def attempt_classify_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempt_classify(read_table(spark, tables_dir, "fetch_attempts"))


def _url_aggregates(log: DataFrame) -> DataFrame:
    """Per (run_id, url): attempt counts, final kind, bytes and times."""
    d = _per_url(log)
    last = F.max(F.struct("attempt", "attempt_id", "kind")).alias("last")
    return d.groupBy("run_id", "url").agg(
        F.count("*").alias("n_attempts"),
        last,
        F.sum("bytes_received").alias("bytes_received"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.max(ended_at()).alias("last_ended_at"),
    ).select(
        "run_id", "url", "n_attempts",
        F.col("last.attempt").alias("last_attempt"),
        F.col("last.kind").alias("final_kind"),
        (F.col("last.kind") == "ok").alias("succeeded"),
        "bytes_received", "first_started_at", "last_started_at", "last_ended_at",
    )


def url_outcome(log: DataFrame) -> DataFrame:
    """Final outcome per run and URL: tries, last error kind, bytes moved."""
    return _url_aggregates(log).drop("last_ended_at")


URL_OUTCOME_SQL = f"""WITH {DEDUPED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY attempt DESC, attempt_id DESC) AS rn FROM k)
SELECT run_id, url, count(DISTINCT attempt_id) AS n_attempts, max(attempt) AS last_attempt,
  max(CASE WHEN rn = 1 THEN kind END) AS final_kind, max(CASE WHEN rn = 1 THEN kind END) = 'ok' AS succeeded,
  sum(bytes_received)::BIGINT AS bytes_received, min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM r GROUP BY run_id, url"""


def url_outcome_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_outcome(read_table(spark, tables_dir, "fetch_attempts"))


def retry_budget_check(log: DataFrame, max_attempts: int = 5) -> DataFrame:
    """(run, URL) pairs whose retries broke the policy.

    Everything is an aggregate over the URL's attempts ordered by
    (attempt, attempt_id): an attempt follows an 'ok' (or a permanent
    failure) exactly when the first such attempt is not the last attempt.
    """
    d = _per_url(log).withColumn("retryable", is_retryable("kind"))
    order = F.struct("attempt", "attempt_id")
    permanent = (F.col("kind") != "ok") & ~F.col("retryable")
    g = d.groupBy("run_id", "url").agg(
        F.count("*").alias("n"),
        F.count_distinct("attempt").alias("n_values"),
        F.min("attempt").alias("lo"),
        F.max("attempt").alias("hi"),
        F.max(order).alias("last"),
        F.min(F.when(F.col("kind") == "ok", order)).alias("first_ok"),
        F.min(F.when(permanent, order)).alias("first_perm"),
    )
    out = g.select(
        "run_id", "url",
        (F.col("n") > max_attempts).alias("too_many"),
        (~((F.col("lo") == 1) & (F.col("hi") == F.col("n")) & (F.col("n_values") == F.col("n")))).alias("bad_numbering"),
        F.coalesce(F.col("first_ok") < F.col("last"), F.lit(False)).alias("after_success"),
        F.coalesce(F.col("first_perm") < F.col("last"), F.lit(False)).alias("after_permanent"),
    )
    return out.where(F.col("too_many") | F.col("bad_numbering") | F.col("after_success") | F.col("after_permanent"))


RETRY_BUDGET_CHECK_SQL = f"""WITH {DEDUPED_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY attempt, attempt_id) AS pos,
  lag(kind) OVER (PARTITION BY run_id, url ORDER BY attempt, attempt_id) AS prev_kind FROM k),
g AS (SELECT run_id, url, count(*) > 5 AS too_many,
  bool_or(attempt <> pos) AS bad_numbering,
  coalesce(bool_or(prev_kind = 'ok'), false) AS after_success,
  coalesce(bool_or(prev_kind NOT IN ('ok','throttled','server_error','connect','timeout','short_read')), false) AS after_permanent
  FROM o GROUP BY run_id, url)
SELECT * FROM g WHERE too_many OR bad_numbering OR after_success OR after_permanent"""


def retry_budget_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retry_budget_check(read_table(spark, tables_dir, "fetch_attempts"))


def range_honor_check(log: DataFrame) -> DataFrame:
    """Whether servers honoured Range requests, and bytes to discard."""
    d = dedupe_attempts(log).where(F.col("range_start").isNotNull() & F.col("http_status").isNotNull())
    prefix = F.concat(F.lit("bytes "), F.col("range_start").cast("string"), F.lit("-"))
    honored = (F.col("http_status") == 206) & F.coalesce(F.col("content_range").startswith(prefix), F.lit(False))
    outcome = (
        F.when(honored, "honored")
        .when(F.col("http_status") == 200, "ignored")
        .when(F.col("http_status") == 206, "bad_range")
        .otherwise("error")
    )
    discard = F.when(F.col("http_status") == 200, F.col("range_start")).otherwise(F.lit(0)).cast("bigint")
    return d.select("attempt_id", honored.alias("honored"), discard.alias("discard_bytes"), outcome.alias("outcome"))


RANGE_HONOR_CHECK_SQL = f"""WITH {DEDUPED_SQL},
h AS (SELECT *, http_status = 206 AND coalesce(starts_with(content_range, 'bytes ' || range_start || '-'), false) AS honored
  FROM d WHERE range_start IS NOT NULL AND http_status IS NOT NULL)
SELECT attempt_id, honored, (CASE WHEN http_status = 200 THEN range_start ELSE 0 END)::BIGINT AS discard_bytes,
  CASE WHEN honored THEN 'honored' WHEN http_status = 200 THEN 'ignored' WHEN http_status = 206 THEN 'bad_range' ELSE 'error' END AS outcome
FROM h"""


def range_honor_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_honor_check(read_table(spark, tables_dir, "fetch_attempts"))


def short_reads(log: DataFrame) -> DataFrame:
    """Attempts that delivered fewer bytes than advertised."""
    d = dedupe_attempts(log).where(F.col("content_length").isNotNull() & (F.col("bytes_received") < F.col("content_length")))
    return d.select(
        "attempt_id", "run_id", "url",
        (F.col("content_length") - F.col("bytes_received")).alias("missing_bytes"),
        F.col("error").isNotNull().alias("has_error"),
    )


SHORT_READS_SQL = """SELECT DISTINCT attempt_id, run_id, url, content_length - bytes_received AS missing_bytes,
  error IS NOT NULL AS has_error FROM fetch_attempts
WHERE content_length IS NOT NULL AND bytes_received < content_length"""


def short_reads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return short_reads(read_table(spark, tables_dir, "fetch_attempts"))


def length_mismatch(log: DataFrame, origin: DataFrame) -> DataFrame:
    """Responses whose advertised length disagrees with the object's size.

    Only the body length crosses the join: it is computed at the scan, so
    payload bytes never enter the shuffle.
    """
    sizes = origin.where(F.col("body").isNotNull()).select("url", F.octet_length("body").cast("bigint").alias("n"))
    d = dedupe_attempts(log).where(F.col("content_length").isNotNull() & F.col("http_status").isin(200, 206))
    j = d.join(sizes, "url")
    expected = F.when(F.col("http_status") == 200, F.col("n")).otherwise(F.col("n") - F.coalesce(F.col("range_start"), F.lit(0)))
    j = j.withColumn("expected", expected)
    return j.where(F.col("content_length") != F.col("expected")).select(
        "attempt_id", "url", "content_length", "expected", (F.col("content_length") - F.col("expected")).alias("diff")
    )


LENGTH_MISMATCH_SQL = f"""WITH {DEDUPED_SQL},
j AS (SELECT d.attempt_id, d.url, d.content_length,
  CASE WHEN d.http_status = 200 THEN octet_length(o.body) ELSE octet_length(o.body) - coalesce(d.range_start, 0) END::BIGINT AS expected
  FROM d JOIN origin_objects o ON o.url = d.url
  WHERE o.body IS NOT NULL AND d.content_length IS NOT NULL AND d.http_status IN (200, 206))
SELECT attempt_id, url, content_length, expected, content_length - expected AS diff FROM j WHERE content_length <> expected"""


def length_mismatch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_mismatch(read_table(spark, tables_dir, "fetch_attempts"), read_table(spark, tables_dir, "origin_objects"))


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def retry_wait_gaps(log: DataFrame) -> DataFrame:
    """Pause before each retry: its start minus the end of the attempt
    before it, in whole milliseconds rounded down."""
    d = _per_url(log)
    w = Window.partitionBy("run_id", "url").orderBy("attempt", "attempt_id")
    prev_end_us = F.lag(_micros(F.col("started_at")) + F.col("elapsed_ms") * 1000).over(w)
    d = d.select("attempt_id", F.lag("attempt_id").over(w).alias("prev_attempt_id"),
                 (_micros(F.col("started_at")) - prev_end_us).alias("gap_us"))
    gap_ms = ((F.col("gap_us") - F.pmod(F.col("gap_us"), F.lit(1000))) / 1000).cast("bigint")
    return d.where(F.col("prev_attempt_id").isNotNull()).select("attempt_id", "prev_attempt_id", gap_ms.alias("gap_ms"))


RETRY_WAIT_GAPS_SQL = f"""WITH {DEDUPED_SQL},
o AS (SELECT attempt_id, lag(attempt_id) OVER w AS prev_attempt_id,
  epoch_us(started_at) - lag(epoch_us(started_at) + elapsed_ms * 1000) OVER w AS gap_us FROM d
  WINDOW w AS (PARTITION BY run_id, url ORDER BY attempt, attempt_id))
SELECT attempt_id, prev_attempt_id, floor(gap_us / 1000)::BIGINT AS gap_ms FROM o WHERE prev_attempt_id IS NOT NULL"""


def retry_wait_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retry_wait_gaps(read_table(spark, tables_dir, "fetch_attempts"))


def late_log_rows(log: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Log rows that reached the store more than an hour after the attempt ended."""
    d = dedupe_attempts(log)
    end_us = _micros(F.col("started_at")) + F.col("elapsed_ms") * 1000
    delay_us = _micros(F.col("landed_at")) - end_us
    return d.where(delay_us > threshold_s * 1_000_000).select(
        "attempt_id", "run_id", (delay_us / 1e6).alias("delay_s")
    )


LATE_LOG_ROWS_SQL = f"""WITH {DEDUPED_SQL}
SELECT attempt_id, run_id, (epoch_us(landed_at) - epoch_us(started_at) - elapsed_ms * 1000) / 1e6 AS delay_s FROM d
WHERE epoch_us(landed_at) - epoch_us(started_at) - elapsed_ms * 1000 > 3600000000"""


def late_log_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_log_rows(read_table(spark, tables_dir, "fetch_attempts"))


def run_summary(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per submitted run: URLs, attempts, outcomes, bytes and time span."""
    u = _url_aggregates(log)
    per_run = u.groupBy("run_id").agg(
        F.count("*").alias("n_urls"),
        F.sum("n_attempts").alias("n_attempts"),
        F.count_if(F.col("succeeded")).alias("n_succeeded"),
        F.count_if(~F.col("succeeded")).alias("n_failed"),
        F.sum("bytes_received").alias("bytes_received"),
        F.min("first_started_at").alias("first_started_at"),
        F.max("last_ended_at").alias("last_ended_at"),
    )
    j = runs.select("run_id", "submitted_by").join(per_run, "run_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select(
        "run_id", "submitted_by", zero("n_urls"), zero("n_attempts"), zero("n_succeeded"),
        zero("n_failed"), zero("bytes_received"), "first_started_at", "last_ended_at",
    )


RUN_SUMMARY_SQL = f"""WITH {DEDUPED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY attempt DESC, attempt_id DESC) AS rn FROM k),
u AS (SELECT run_id, url, max(CASE WHEN rn = 1 THEN kind END) = 'ok' AS ok FROM r GROUP BY run_id, url),
a AS (SELECT run_id, count(DISTINCT url) AS n_urls, count(*) AS n_attempts, sum(bytes_received) AS b,
  min(started_at) AS first_started_at, max(started_at + elapsed_ms * INTERVAL 1 MILLISECOND) AS last_ended_at FROM d GROUP BY run_id),
s AS (SELECT run_id, count(*) FILTER (WHERE ok) AS n_succeeded, count(*) FILTER (WHERE NOT ok) AS n_failed FROM u GROUP BY run_id)
SELECT c.run_id, c.submitted_by, coalesce(a.n_urls, 0)::BIGINT AS n_urls, coalesce(a.n_attempts, 0)::BIGINT AS n_attempts,
  coalesce(s.n_succeeded, 0)::BIGINT AS n_succeeded, coalesce(s.n_failed, 0)::BIGINT AS n_failed,
  coalesce(a.b, 0)::BIGINT AS bytes_received, a.first_started_at, a.last_ended_at
FROM copy_runs c LEFT JOIN a USING (run_id) LEFT JOIN s USING (run_id)"""


def run_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_summary(read_table(spark, tables_dir, "fetch_attempts"), read_table(spark, tables_dir, "copy_runs"))


def error_signatures(log: DataFrame) -> DataFrame:
    """Transfer errors grouped into signatures, with counts and time span."""
    d = log.where(F.col("error").isNotNull()).withColumn("signature", error_signature()).drop("error")
    return dedupe_attempts(d).groupBy("signature").agg(
        F.count("*").alias("n_attempts"),
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.min("attempt_id").alias("example_attempt_id"),
    )


ERROR_SIGNATURES_SQL = r"""WITH d AS (SELECT DISTINCT * FROM fetch_attempts WHERE error IS NOT NULL),
s AS (SELECT *, regexp_replace(regexp_replace(replace(split_part(error, chr(10), 1), chr(13), ''),
  '[^ ]*:/[^ ]*', '<url>', 'g'), '[0-9]+', '#', 'g') AS signature FROM d)
SELECT signature, count(*) AS n_attempts, count(DISTINCT url) AS n_urls, count(DISTINCT run_id) AS n_runs,
  min(started_at) AS first_started_at, max(started_at) AS last_started_at, min(attempt_id) AS example_attempt_id
FROM s GROUP BY signature"""


def error_signatures_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_signatures(read_table(spark, tables_dir, "fetch_attempts"))


def with_host(df: DataFrame) -> DataFrame:
    return df.withColumn("host", url_host("url"))


def host_failure_rates(log: DataFrame) -> DataFrame:
    """Per origin host: attempts, failures and failure rate."""
    d = with_host(classified(log)).where(F.col("host").isNotNull())
    g = d.groupBy("host").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(F.col("kind") != "ok").alias("n_failed"),
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct("run_id").alias("n_runs"),
    )
    return g.select("host", "n_attempts", "n_failed", (F.col("n_failed") / F.col("n_attempts")).alias("fail_rate"), "n_urls", "n_runs")


HOST_FAILURE_RATES_SQL = f"""WITH {DEDUPED_SQL}, h AS (SELECT *, {HOST_SQL} AS host FROM k)
SELECT host, count(*) AS n_attempts, count(*) FILTER (WHERE kind <> 'ok') AS n_failed,
  (count(*) FILTER (WHERE kind <> 'ok'))::DOUBLE / count(*) AS fail_rate, count(DISTINCT url) AS n_urls,
  count(DISTINCT run_id) AS n_runs FROM h WHERE host IS NOT NULL GROUP BY host"""


def host_failure_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_failure_rates(read_table(spark, tables_dir, "fetch_attempts"))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def host_daily_volume(log: DataFrame) -> DataFrame:
    """Bytes and successful transfers per origin host and UTC day."""
    d = with_host(classified(log)).where(F.col("host").isNotNull() & (F.col("kind") == "ok"))
    return d.groupBy("host", utc_day(F.col("started_at")).alias("day")).agg(
        F.count("*").alias("n_ok"), F.sum("bytes_received").alias("bytes"), F.max("elapsed_ms").alias("max_elapsed_ms")
    )


HOST_DAILY_VOLUME_SQL = f"""WITH {DEDUPED_SQL}, h AS (SELECT *, {HOST_SQL} AS host FROM k WHERE kind = 'ok')
SELECT host, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS n_ok, sum(bytes_received)::BIGINT AS bytes,
  max(elapsed_ms) AS max_elapsed_ms FROM h WHERE host IS NOT NULL GROUP BY ALL"""


def host_daily_volume_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_daily_volume(read_table(spark, tables_dir, "fetch_attempts"))


def worker_failure_rates(log: DataFrame) -> DataFrame:
    """Per executor host: attempts, failure rate and origin hosts served."""
    d = with_host(classified(log)).where(F.col("worker").isNotNull())
    g = d.groupBy("worker").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(F.col("kind") != "ok").alias("n_failed"),
        F.count_distinct("host").alias("n_hosts"),
    )
    return g.select("worker", "n_attempts", "n_failed", (F.col("n_failed") / F.col("n_attempts")).alias("fail_rate"), "n_hosts")


WORKER_FAILURE_RATES_SQL = f"""WITH {DEDUPED_SQL}, h AS (SELECT *, {HOST_SQL} AS host FROM k)
SELECT worker, count(*) AS n_attempts, count(*) FILTER (WHERE kind <> 'ok') AS n_failed,
  (count(*) FILTER (WHERE kind <> 'ok'))::DOUBLE / count(*) AS fail_rate, count(DISTINCT host) AS n_hosts
FROM h WHERE worker IS NOT NULL GROUP BY worker"""


def worker_failure_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worker_failure_rates(read_table(spark, tables_dir, "fetch_attempts"))


def host_peak_concurrency(log: DataFrame, bucket_us: int = 3_600_000_000) -> DataFrame:
    """Largest number of simultaneous transfers per host, and when.

    A sweep line: +1 at each start, -1 at each end, summed per instant.
    The running sum is split by time bucket so a hot host is spread over many
    tasks: each bucket starts from the carry of earlier buckets (a small
    per-host, per-bucket table), then runs its own window.
    """
    d = with_host(dedupe_attempts(log)).where(F.col("host").isNotNull() & (F.col("elapsed_ms") > 0))
    start = _micros(F.col("started_at"))
    events = d.select("host", F.explode(F.array(
        F.struct(start.alias("t"), F.lit(1).alias("delta")),
        F.struct((start + F.col("elapsed_ms") * 1000).alias("t"), F.lit(-1).alias("delta")),
    )).alias("e")).select("host", "e.t", "e.delta")
    net = events.groupBy("host", "t").agg(F.sum("delta").alias("net")).withColumn(
        "bucket", F.floor(F.col("t") / bucket_us)
    )
    per_bucket = net.groupBy("host", "bucket").agg(F.sum("net").alias("bucket_net"))
    carry_w = Window.partitionBy("host").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("host", "bucket", F.coalesce(F.sum("bucket_net").over(carry_w), F.lit(0)).alias("carry"))
    run_w = Window.partitionBy("host", "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = net.join(carry, ["host", "bucket"]).select(
        "host", "t", (F.col("carry") + F.sum("net").over(run_w)).alias("level")
    )
    best = running.groupBy("host").agg(F.max(F.struct(F.col("level"), (-F.col("t")).alias("neg_t"))).alias("b"))
    return best.select("host", F.col("b.level").cast("bigint").alias("peak"), F.timestamp_micros(-F.col("b.neg_t")).alias("peak_at"))


HOST_PEAK_CONCURRENCY_SQL = f"""WITH {DEDUPED_SQL}, h AS (SELECT *, {HOST_SQL} AS host FROM d WHERE elapsed_ms > 0),
e AS (SELECT host, epoch_us(started_at) AS t, 1 AS delta FROM h WHERE host IS NOT NULL
  UNION ALL SELECT host, epoch_us(started_at) + elapsed_ms * 1000, -1 FROM h WHERE host IS NOT NULL),
n AS (SELECT host, t, sum(delta) AS net FROM e GROUP BY host, t),
r AS (SELECT host, t, sum(net) OVER (PARTITION BY host ORDER BY t) AS level FROM n),
m AS (SELECT host, max(level) AS peak FROM r GROUP BY host)
SELECT m.host, m.peak::BIGINT AS peak, make_timestamp(min(r.t)) AS peak_at FROM m JOIN r ON r.host = m.host AND r.level = m.peak
GROUP BY m.host, m.peak"""


def host_peak_concurrency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_peak_concurrency(read_table(spark, tables_dir, "fetch_attempts"))


def slowest_transfers(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` slowest successful transfers by throughput (a top-k report:
    each partition keeps its own ``n`` before the final merge)."""
    d = classified(log).where((F.col("kind") == "ok") & (F.col("bytes_received") > 0) & (F.col("elapsed_ms") > 0))
    d = d.select("attempt_id", "url", (F.col("bytes_received") * 1000.0 / F.col("elapsed_ms")).alias("bytes_per_s"))
    top = d.orderBy("bytes_per_s", "attempt_id").limit(n)
    w = Window.orderBy("bytes_per_s", "attempt_id")
    return top.select(F.row_number().over(w).alias("rank"), "attempt_id", "url", "bytes_per_s")


SLOWEST_TRANSFERS_SQL = f"""WITH {DEDUPED_SQL},
c AS (SELECT attempt_id, url, bytes_received * 1000.0 / elapsed_ms AS bytes_per_s FROM k
  WHERE kind = 'ok' AND bytes_received > 0 AND elapsed_ms > 0)
SELECT (row_number() OVER (ORDER BY bytes_per_s, attempt_id))::INTEGER AS rank, attempt_id, url, bytes_per_s
FROM c ORDER BY bytes_per_s, attempt_id LIMIT 100"""


def slowest_transfers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slowest_transfers(read_table(spark, tables_dir, "fetch_attempts"))


def approx_elapsed_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful transfer time per
    host; the quantile sketches merge partially, so hot hosts are cheap."""
    d = with_host(classified(log)).where(F.col("host").isNotNull() & (F.col("kind") == "ok"))
    g = d.groupBy("host").agg(
        F.count("*").alias("n"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("p"),
    )
    return g.select("host", "n", F.col("p")[0].cast("bigint").alias("p50_ms"), F.col("p")[1].cast("bigint").alias("p95_ms"))


def approx_elapsed_percentiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_elapsed_percentiles(read_table(spark, tables_dir, "fetch_attempts"))


def approx_top_hosts(log: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Hosts with at least ``min_share`` of all attempts, and their shares.

    One pass keeps a heavy-hitter sketch and the total per task; its size
    depends on ``min_share`` alone. A share is too large by ``min_share`` / 100
    at most, and no such host is missed.
    """
    d = with_host(dedupe_attempts(log).select("attempt_id", "url")).where(F.col("host").isNotNull())
    most = math.ceil(1 / min_share)
    top = d.agg(F.expr(f"approx_top_k(host, {most}, {1 << (200 * most).bit_length()})").alias("top"), F.count("*").alias("total"))
    shares = top.select(F.explode("top").alias("t"), "total").select("t.item", (F.col("t.count") / F.col("total")).alias("share_est"))
    return shares.where(F.col("share_est") >= min_share).withColumnRenamed("item", "host")


def approx_top_hosts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_hosts(read_table(spark, tables_dir, "fetch_attempts"))


def retry_failed_manifest(log: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Restart manifests: per run, the URLs whose last attempt failed with a
    retryable error, numbered in code-point order.

    Numbers come from a range-partitioned sort and per-partition offsets
    (``urlferry.plans.spread.global_index``), so no run's URLs are numbered
    in a single task. With ``out_dir``, each run's manifest is written as
    one text file under ``out_dir/run_id=<id>/``, in line order.
    """
    from urlferry.plans.spread import global_index

    u = _url_aggregates(log).where(~F.col("succeeded") & is_retryable("final_kind")).select("run_id", "url")
    idx = global_index(u, ["run_id", "url"])
    first = idx.groupBy("run_id").agg(F.min("idx").alias("first_idx"))
    out = idx.join(first, "run_id").select(
        "run_id", (F.col("idx") - F.col("first_idx") + 1).cast("int").alias("line_no"), "url"
    )
    if out_dir is not None:
        (out.repartition("run_id").sortWithinPartitions("run_id", "line_no")
            .select("run_id", "url").write.mode("errorifexists").partitionBy("run_id").text(out_dir))
    return out


RETRY_FAILED_MANIFEST_SQL = f"""WITH {DEDUPED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY attempt DESC, attempt_id DESC) AS rn FROM k),
f AS (SELECT run_id, url FROM r WHERE rn = 1 AND kind IN ('throttled','server_error','connect','timeout','short_read'))
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY url))::INTEGER AS line_no, url FROM f"""


def retry_failed_manifest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "fetch_attempts")
    return retry_failed_manifest(log, out_dir=scratch_path(spark, "retry-manifests"))
