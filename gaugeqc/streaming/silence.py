"""Alarms for stations that have fallen silent, raised while readings stream in by load time.

A row that lands soon after its reading time shows that the station is alive from then until a day
after the reading. These spans, joined where they meet, are all that is kept of a station. Between two
of them it was silent, and after the last one it is, once the newest row of any station lies beyond
it. So an alarm does not wait for the silent station. Joining spans twice changes nothing, so a batch
may run again after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeqc.functions import epoch_seconds
from gaugeqc.operators.clean import merge_station_aliases, with_parsed_time
from gaugeqc.session import join_path
from gaugeqc.sources.sinks import read_versions, write_table

ALIVE = "station_id string, since timestamp, last timestamp, clock timestamp"
ALARMS = "station_id string, last timestamp, raised_at timestamp, cleared_at timestamp, withdrawn boolean"


def process_readings_batch(batch: DataFrame, rules: DataFrame, out_dir: str, silence_hours: int = 24) -> None:
    """Bring the alarms in out_dir up to the newest load time of a batch of landed readings."""
    spark, (alive_path, alarms_path) = batch.sparkSession, (join_path(out_dir, name) for name in ("alive", "alarms"))
    limit = F.make_interval(hours=F.lit(silence_hours))
    batch = batch.select("station_id", "station_name", "timestamp", "loaded_at")
    read_at = F.timestamp_seconds(epoch_seconds("ts")).alias("read_at")
    # Stored with its times parsed: Spark would otherwise parse the text again for every comparison of read_at.
    timed = with_parsed_time(merge_station_aliases(batch, rules)).select("station_id", read_at, "loaded_at").persist()
    rows = timed.where("read_at <= loaded_at")

    clock = timed.agg(F.max("loaded_at")).first()[0]
    if clock is None:
        timed.unpersist()
        return
    heard = rows.groupBy("station_id", F.col("loaded_at").alias("since")).agg(F.max("read_at").alias("last"))
    spans = heard.where(F.col("last") + limit >= F.col("since")).withColumn("clock", F.lit(clock))
    earlier = read_versions(spark, alive_path, ALIVE)
    if earlier is not None:
        spans = spans.unionByName(earlier)
    in_order = Window.partitionBy("station_id").orderBy("since", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) + limit
    apart = F.coalesce(F.col("since") > reached, F.lit(True)).cast("int")
    joined = spans.withColumn("apart", apart).withColumn("span", F.sum("apart").over(in_order)).groupBy("station_id", "span").agg(
        F.min("since").alias("since"), F.max("last").alias("last"), F.max("clock").alias("clock")
    )
    alive = write_table(joined.drop("span"), alive_path)

    station = Window.partitionBy("station_id").orderBy("since")
    now = F.greatest(F.max("clock").over(Window.partitionBy("station_id")), F.lit(clock))
    silences = alive.select("station_id", "last", (F.col("last") + limit).alias("raised_at"), F.lead("since").over(station).alias("cleared_at"), now.alias("now"))
    silences = silences.where(F.coalesce("cleared_at", "now") > F.col("raised_at")).drop("now")
    measured = late_alarms(rows, silences)
    known = read_versions(spark, alarms_path, ALARMS)
    if known is not None:
        measured = measured.unionByName(known.where("withdrawn").select("station_id", "raised_at"))
    alarms = silences.join(measured.distinct().withColumn("found", F.lit(True)), ["station_id", "raised_at"], "left")
    write_table(alarms.select("station_id", "last", "raised_at", "cleared_at", F.coalesce("found", F.lit(False)).alias("withdrawn")), alarms_path)
    timed.unpersist()


def late_alarms(rows: DataFrame, silences: DataFrame) -> DataFrame:
    """station_id and raised_at of silences in which the station had measured, by rows that landed after the alarm.

    Rows and silences meet by station and day, so a row is compared with the silences of its day
    only, not with all that its station ever had.
    """
    days = F.explode(F.sequence(F.to_date("last"), F.to_date("raised_at"))).alias("day")
    found = rows.withColumn("day", F.to_date("read_at")).join(silences.select("station_id", "last", "raised_at", days), ["station_id", "day"])
    return found.where("loaded_at > raised_at AND read_at > last AND read_at <= raised_at").select("station_id", "raised_at")


def read_alarms(spark, out_dir: str) -> DataFrame:
    """All alarms so far: one row for each unbroken silence of a station that had reported before.

    last_reading is the latest reading time when it began, raised_at the instant the alarm was due,
    cleared_at when a row ended the silence (NULL while it lasts). withdrawn tells that the station
    had measured before the alarm, and only its data came late.
    """
    last_reading = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("last").cast("timestamp_ntz"))
    alarms = read_versions(spark, join_path(out_dir, "alarms"), ALARMS)
    return alarms.select("station_id", last_reading.alias("last_reading"), "raised_at", "cleared_at", "withdrawn")


def start_silence_alarms(readings: DataFrame, rules: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the alarms over a stream of landed readings that arrive in order of loaded_at."""
    rules = rules.persist()

    def each(batch: DataFrame, batch_id: int) -> None:
        process_readings_batch(batch, rules, out_dir)

    writer = readings.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
