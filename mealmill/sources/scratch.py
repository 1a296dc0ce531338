"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mealmill.errors import NoSharedFolderError
from mealmill.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class OwnedFolder:
    """A uniquely named directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/mealmill-{uuid.uuid4().hex}"
        self._files, self._location = storage.locate(spark, self.path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)


_scopes: ContextVar[tuple[OwnedFolder, ...]] = ContextVar("scratch_scopes", default=())


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise NoSharedFolderError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mealmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory at a new ``scratch_path`` and return its path."""
    path = scratch_path(spark)
    storage.make_folder(spark, path)
    return path


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the active ``scratch_scope``, or else in the shared directory."""
    return _unique_path(spark, _scopes.get())


def _unique_path(spark: SparkSession, scopes: tuple[OwnedFolder, ...]) -> str:
    parent_dir = scopes[-1].path if scopes else get_shared_folder(spark).rstrip("/")
    return f"{parent_dir}/mealmill-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data materialised inside the block."""
    scope_dir = OwnedFolder(spark, get_shared_folder(spark))
    token = _scopes.set((*_scopes.get(), scope_dir))
    try:
        yield
    finally:
        _scopes.reset(token)
        scope_dir.remove()


def materialise(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute the rows once, write them to Parquet and return a DataFrame that reads them back.

    This truncates lineage like a checkpoint, and also gives downstream queries column pruning,
    predicate pushdown and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_in_parent_scope(rows: DataFrame) -> DataFrame:
    """Materialise the rows in the parent ``scratch_scope`` so they outlive the current one."""
    return materialise(rows, _unique_path(rows.sparkSession, _scopes.get()[:-1]))


@contextmanager
def written_for_now(rows: DataFrame, path: str) -> Iterator[None]:
    """Stage the rows as Parquet at ``path``, and delete them only if the block succeeds."""
    rows.write.parquet(path, mode="overwrite")
    yield
    fs, hadoop_path = storage.locate(rows.sparkSession, path)
    fs.delete(hadoop_path, True)
