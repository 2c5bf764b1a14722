"""Datasets below one root that change together: readers see all of a run's writes or none.

Every write goes to a new folder, ``<root>/<dataset>/versao=<id>/<partitions>``. What readers see is named by a small
JSON file, ``<root>/_versoes/<number>.json``: for each dataset the folders that belong to it now. A run
writes whatever it needs and then adds the next file, which is one atomic step; a run that stops before has changed nothing
for anybody. A new partition takes the place of the old one with the same values, other partitions are never touched.
Replaced folders stay until someone deletes them, so readers that have started on them can finish.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.sources.datasets import KEPT_FILES, rebalanced

VERSIONS = "_versoes"


class PublishedMeanwhileError(RuntimeError):
    """Another run has published since this one read the current version; run again on top of it."""


@dataclass(frozen=True)
class Version:
    """The folders that make up each dataset of ``root``, and the last batch taken in from each stream."""

    root: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def added(self, dataset: str, folders: Iterable[str]) -> Version:
        """This version with further ``folders`` in a dataset."""
        return replace(self, folders=self.folders | {dataset: [*self.folders.get(dataset, []), *folders]})

    def replaced(self, dataset: str, folders: Sequence[str], gone: Collection[str] = ()) -> Version:
        """This version with ``folders`` in place of those with the same partition values, and without the ``gone`` partitions."""
        taken = {partition(folder) for folder in folders} | set(gone)
        kept = [folder for folder in self.folders.get(dataset, []) if partition(folder) not in taken]
        return replace(self, folders=self.folders | {dataset: [*kept, *folders]})

    def only(self, dataset: str, partitions: Collection[str]) -> Version:
        """This version as if the dataset had no other ``partitions``."""
        return replace(self, folders=self.folders | {dataset: [f for f in self.folders.get(dataset, []) if partition(f) in partitions]})


def partition(folder: str) -> str:
    """The partition values of a folder, such as ``ano=2025/mes=3``, whatever write it comes from."""
    return folder.partition("/")[2]


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def current_version(spark: SparkSession, root: str) -> Version:
    """The version that readers of ``root`` see now; an empty one before the first run."""
    at, files = _file_system(spark, f"{root}/{VERSIONS}")
    names = [status.getPath().getName() for status in files.listStatus(at)] if files.exists(at) else []
    published = sorted(name for name in names if name.endswith(".json") and not name.startswith((".", "_")))
    if not published:
        return Version(root)
    text = spark.read.text(f"{root}/{VERSIONS}/{published[-1]}", wholetext=True).first().value
    return Version(root, **json.loads(text))


def publish(spark: SparkSession, version: Version) -> Version:
    """Make ``version`` what readers see, all datasets at once.

    Its file is written under another name and then renamed, so no reader finds half of it.
    """
    number = version.number + 1
    final, files = _file_system(spark, f"{version.root}/{VERSIONS}/{number:012d}.json")
    draft, _ = _file_system(spark, f"{version.root}/{VERSIONS}/_{uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(json.dumps({"number": number, "folders": version.folders, "batches": version.batches}).encode()))
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise PublishedMeanwhileError(f"{final} exists already")
    return replace(version, number=number)


def write_folders(df: DataFrame, version: Version, dataset: str, partition_cols: Sequence[str], together: bool = False) -> list[str]:
    """Write ``df`` to a new folder of the dataset, unseen until published; returns a folder for each partition.

    ``together`` says that the rows of a partition are in few tasks already; they are not shuffled then.
    """
    base = f"{version.root}/{dataset}"
    path = f"{base}/versao={uuid4().hex}"
    (df if together else rebalanced(df, partition_cols)).write.options(**KEPT_FILES).partitionBy(*partition_cols).parquet(path)
    return sorted(files_by_folder(df.sparkSession.read.schema(df.schema).parquet(path), dataset))


def files_by_folder(stored: DataFrame, dataset: str) -> Counter[str]:
    """How many files each folder of a dataset has, of those that ``stored`` reads."""
    return Counter(unquote(file).rpartition(f"/{dataset}/")[2].rpartition("/")[0] for file in stored.inputFiles())


def read_folders(spark: SparkSession, version: Version, dataset: str, schema: T.StructType) -> DataFrame:
    """The rows of a dataset in ``version``, in the schema's columns; no rows if the dataset is not there yet."""
    folders = version.folders.get(dataset)
    if not folders:
        return spark.createDataFrame([], schema)
    base = f"{version.root}/{dataset}"
    df = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{folder}" for folder in folders])
    return df.select(*schema.names)
