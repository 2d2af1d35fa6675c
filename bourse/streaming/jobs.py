"""Structured Streaming versions of the quote load and the sector screen.

Both jobs read their landing folder as a file stream and process micro-batches
with ``foreachBatch``. Each batch first appends its new input to a store,
then rebuilds every date the batch touched from *all* input stored for it, and
replaces those dates whole. Replaying a
batch after a failure therefore rewrites the same partitions with the same
rows: progress lives in the stream checkpoint, results are idempotent, and a
restart neither loses nor repeats output. ``trigger(availableNow=True)``
drains what has landed and stops, which is how a daily scheduler runs it;
a continuous deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.common import date_axis
from bourse.operators.flows import INDUSTRY, group_flow, group_leaders, memberships, net_flow, rising_streak
from bourse.plans.feeds import LISTED_QUOTE_CELLS_SQL, OTC_QUOTE_CELLS_SQL, quote_bodies_sql
from bourse.plans.screens import DEFAULT_SOURCE, QUOTE_COLUMNS, quoted_leaders
from bourse.session import run_dir
from bourse.sinks.tables import append_watermark, read_current, replace_partitions, write_versioned
from bourse.sources.payloads import exploded, json_bodies, latest_valid, listed_quote_rows, otc_quote_rows
from bourse.sources.tables import PRICE_COLUMNS, PRICE_SCHEMA, read_table

ALERT_SCHEMA = (
    "date date, stock_id string, industries string, net_flow bigint, open decimal(7,2), high decimal(7,2), "
    "low decimal(7,2), close decimal(7,2), volume bigint, spread decimal(7,2), daily_return double"
)
DAY_SCHEMA = "date date, industry_name string, flow bigint, stock_id string, net bigint"


def file_stream(spark: SparkSession, path: str, max_bytes: int | None = None) -> DataFrame:
    """A file stream over a Parquet dataset folder (or one Parquet file, by
    streaming its folder filtered to that name). A batch takes one file, or as
    many as ``max_bytes`` allows."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader.option("maxFilesPerTrigger", 1)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """False when ``path`` names a single Parquet file rather than a folder."""
    files = spark.read.parquet(path).inputFiles()
    return not (len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")))


def rebuild_quotes(store: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Price rows of every stored session whose two markets each have a
    valid body with rows, from the latest valid body per (as_of, url)."""
    bodies = json_bodies(store, "quotes", "listed").unionByName(json_bodies(store, "quotes", "otc"))
    best = latest_valid(bodies).where(F.size("rows") > 0)
    ready = best.groupBy("as_of").agg(F.count_distinct("market").alias("m")).where("m = 2").select("as_of")
    best = best.join(F.broadcast(ready), "as_of", "left_semi")
    listed = listed_quote_rows(exploded(best.where(F.col("market") == "listed")))
    otc = otc_quote_rows(exploded(best.where(F.col("market") == "otc")))
    return listed.unionByName(otc).join(known_ids, "stock_id", "left_semi").select(*PRICE_COLUMNS).distinct()


def stream_ingest_quotes(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None, landing: str | None = None
) -> DataFrame:
    """Streaming quote load: each batch rebuilds every session it touched
    from all quote payloads landed for it (late or repeated ones included),
    replaces those sessions in daily_stock_price and advances the watermark.
    Returns the rows written by the stream."""
    target = target or run_dir(spark, "lake")
    checkpoint = checkpoint or f"{target}/_checkpoints/stream_ingest_quotes"
    landing = landing or f"{root.rstrip('/')}/landed_payloads.parquet"
    store_path = f"{target}/_landed_quotes.parquet"
    known = read_table(spark, root, "stock_info", ("stock_id",)).select(F.trim("stock_id").alias("stock_id")).distinct()

    def process(batch: DataFrame, batch_id: int) -> None:
        quotes = batch.where(F.col("feed") == "quotes").withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
        touched = [r[0] for r in quotes.select("as_of").distinct().collect()]
        if not touched:
            return
        quotes.repartition("as_of").write.mode("append").partitionBy("as_of").parquet(store_path)
        store = batch.sparkSession.read.parquet(store_path).where(F.col("as_of").isin(touched)).distinct()
        rows = rebuild_quotes(store, known)
        if rows.limit(1).count() == 0:
            return
        replace_partitions(rows, target, "daily_stock_price", ["date"])
        latest = rows.agg(F.max("date")).first()[0]
        append_watermark(batch.sparkSession, target, "daily_stock_price", latest, "daily")

    q = (
        file_stream(spark, landing)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    out = read_current(spark, target, "daily_stock_price", PRICE_SCHEMA)
    return out if out is not None else spark.createDataFrame([], PRICE_SCHEMA)


def sector_days(flows: DataFrame, members: DataFrame) -> DataFrame:
    """(date, industry_name, flow, stock_id, net): each industry's net flow and
    its leading stock; a date without any has one row of NULLs."""
    nets = net_flow(flows)
    groups = group_flow(nets, members, INDUSTRY).select("date", *INDUSTRY, "flow")
    led = groups.join(group_leaders(groups, nets, members, INDUSTRY), ["date", *INDUSTRY])
    return nets.select("date").distinct().join(led, "date", "left").select("date", *INDUSTRY, "flow", "stock_id", "net")


def stream_sector_alerts(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    source: str = DEFAULT_SOURCE,
    streak: int = 3,
) -> DataFrame:
    """Streaming sector screen: flows arrive as a stream, taxonomy and
    prices are static. Returns the current alert table.

    Between batches the stream keeps, for every date and industry, the net
    flow and the leading stock (``sector_days``). A batch sums up only the
    dates it has rows for; alerts then follow from that small table, for those
    dates and the ``streak`` dates after each. Flow rows of other dates are
    not read again. Files that hold the same dates share a batch, up to 1 GB,
    so that a backlog does not sum up its dates once for every file.
    """
    target = target or run_dir(spark, "alerts")
    checkpoint = checkpoint or f"{target}/_checkpoints/stream_sector_alerts"
    store_path = f"{target}/_flows.parquet"
    members = memberships(read_table(spark, root, "stock_category"), source)
    prices = read_table(spark, root, "daily_stock_price", ("date", "stock_id", *QUOTE_COLUMNS))

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        touched = [r[0] for r in batch.select("date").where("date IS NOT NULL").distinct().collect()]  # calendar days
        if not touched:
            return
        # Partitioned by month: a daily batch appends to one partition and
        # reads one back.
        month = F.date_format("date", "yyyy-MM")
        batch.withColumn("month", month).repartition("month").write.mode("append").partitionBy("month").parquet(store_path)
        months = {d.strftime("%Y-%m") for d in touched}
        flows = session.read.parquet(store_path).where(F.col("month").isin(*months) & F.col("date").isin(touched))

        old_days = read_current(session, target, "sector_days", DAY_SCHEMA)
        new_days = sector_days(flows, members)
        days = new_days if old_days is None else old_days.where(~F.col("date").isin(touched)).unionByName(new_days)
        days = write_versioned(days, target, "sector_days")

        axis = date_axis(days)
        back = Window.orderBy("date").rowsBetween(-streak, 0)
        hit = axis.withColumn("hit", F.max(F.col("date").isin(touched)).over(back)).where("hit").select("date")
        firing = rising_streak(days.where("industry_name IS NOT NULL"), axis, INDUSTRY, "flow", streak).where("fires")
        fresh = quoted_leaders(firing.join(F.broadcast(hit), "date", "left_semi"), prices)
        old = read_current(session, target, "sector_alerts", ALERT_SCHEMA)
        table = fresh if old is None else old.join(F.broadcast(hit), "date", "left_anti").unionByName(fresh)
        write_versioned(table, target, "sector_alerts")

    q = (
        file_stream(spark, f"{root.rstrip('/')}/daily_institution_trade.parquet", max_bytes=2**30)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    out = read_current(spark, target, "sector_alerts", ALERT_SCHEMA)
    return out if out is not None else spark.createDataFrame([], ALERT_SCHEMA)


STREAM_INGEST_QUOTES_SQL = f"""
WITH b AS ({quote_bodies_sql()}),
best AS (SELECT * FROM b WHERE ok AND len(rows) > 0
         QUALIFY row_number() OVER (PARTITION BY market, as_of, url ORDER BY fetched_at DESC) = 1),
ready AS (SELECT as_of FROM best GROUP BY as_of HAVING count(DISTINCT market) = 2),
r AS (SELECT market, as_of, unnest(rows) AS c FROM best WHERE as_of IN (SELECT as_of FROM ready)),
d AS (SELECT {LISTED_QUOTE_CELLS_SQL} FROM r WHERE market = 'listed'
      UNION ALL SELECT {OTC_QUOTE_CELLS_SQL} FROM r WHERE market = 'otc')
SELECT DISTINCT * FROM d WHERE stock_id IN (SELECT trim(stock_id) FROM stock_info WHERE stock_id IS NOT NULL)
"""
