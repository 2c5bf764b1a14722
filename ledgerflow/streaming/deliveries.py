"""Continuous load of CSV deliveries: one stream, two outputs, each record in exactly one of them and once.

Files land in folders that say what the receiving system knows of them:
``<landing>/fonte=<source>/recebido_em=<instant>/arquivo=<name>/<any name>``, the instant as ISO-8601 with offset. Each file is read
whole, so no line break inside quotes splits a record, and goes through the same parser and gate as the batch run.

A micro-batch writes silver and quarantine to new folders and publishes both in one step, together with its own number. A
batch that stops midway has published nothing and runs again; one that stopped just after publishing is recognised by its number and left alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.deliveries import accepted_records, destinations, judged_deliveries, refused_records
from ledgerflow.operators.ingest import union_all
from ledgerflow.plans.history import QUARANTINE, silver_dataset
from ledgerflow.schema import CALENDAR_COLUMNS, QUARANTINE_SCHEMA, SILVER_SCHEMA
from ledgerflow.sources.datasets import staged, with_text_columns
from ledgerflow.sources.deliveries import MALFORMED_COLUMN, extra_columns
from ledgerflow.sources.feeds import ARRIVAL_FORMAT
from ledgerflow.sources.versions import current_version, publish, read_folders, write_folders
from ledgerflow.streaming.ingest import StreamOptions


def delivery_stream(spark: SparkSession, landing: str, options: StreamOptions = StreamOptions()) -> DataFrame:
    """The files of a landing folder as a stream of deliveries: arquivo, fonte, recebido_em, conteudo."""
    reader = spark.readStream.schema("value string, fonte string, recebido_em string, arquivo string").options(**options.limits())
    arrival = F.to_timestamp("recebido_em", ARRIVAL_FORMAT).alias("recebido_em")
    return reader.text(landing, wholetext=True).select("arquivo", "fonte", arrival, F.col("value").alias("conteudo"))


def load_batch(deliveries: DataFrame, root: str, stream: str, batch_id: int, run_date: str) -> None:
    """Store the records of one micro-batch of ``stream`` below ``root``, unless that was done before."""
    spark = deliveries.sparkSession
    version = current_version(spark, root)
    if version.batches.get(stream, -1) >= batch_id:
        return
    names = extra_columns(deliveries)
    extras = list(names.values())
    judged = staged(judged_deliveries(deliveries, names), "landed")
    silver = accepted_records(judged, extras)
    for row in judged.select("fonte").distinct().toLocalIterator():
        dataset = silver_dataset(row.fonte)
        version = version.added(dataset, write_folders(silver.where(F.col("fonte") == row.fonte), version, dataset, CALENDAR_COLUMNS))
    refused = write_folders(refused_records(judged, run_date, extras), version, QUARANTINE, ["motivo_rejeicao"])
    publish(spark, replace(version.added(QUARANTINE, refused), batches=version.batches | {stream: batch_id}))


def start_deliveries(
    spark: SparkSession, landing: str, root: str, checkpoint: str, run_date: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Load the files of ``landing`` into silver and quarantine below ``root`` as they arrive."""

    def load(batch: DataFrame, batch_id: int) -> None:
        # The id that the checkpoint keeps: a new checkpoint starts a new count of batches.
        load_batch(batch, root, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id, run_date)

    writer = delivery_stream(spark, landing, options).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).queryName("deliveries")
    if options.available_now:
        writer = writer.trigger(availableNow=True)
    elif options.processing_time:
        writer = writer.trigger(processingTime=options.processing_time)
    return writer.start()


def read_loaded(spark: SparkSession, root: str, sources: Sequence[str], extras: Sequence[str] = ()) -> DataFrame:
    """Every record loaded so far with the dataset that holds it; ``extras`` names columns that only some files have."""
    version = current_version(spark, root)
    silver = union_all([read_folders(spark, version, silver_dataset(s), with_text_columns(SILVER_SCHEMA, extras)) for s in sources])
    quarantine = read_folders(spark, version, QUARANTINE, with_text_columns(QUARANTINE_SCHEMA, [*extras, MALFORMED_COLUMN]))
    return destinations(silver, quarantine, extras)
