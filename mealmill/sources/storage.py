"""File and directory operations on any Hadoop-compatible file system that Spark can read."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from mealmill.session import create_empty_df


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file, not a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it does not exist."""
    if not exists(spark, folder):
        return []
    # Fetch all paths as one string; a Py4J call per entry would take minutes for a large zone.
    joined_paths = _java_class(spark, "java.lang.String").join(
        "\0", _child_paths(spark, folder)
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def list_children(spark: SparkSession, folder: str) -> DataFrame:
    """Return each child's ``path`` as a DataFrame, for directories too large to list in Python."""
    if not exists(spark, folder):
        return create_empty_df(spark, "path string")
    return _paths_to_df(spark, _child_paths(spark, folder))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files."""
    spark = df.sparkSession
    return _paths_to_df(spark, _to_java_string_list(spark, df._jdf.inputFiles()))


def _child_paths(spark: SparkSession, folder: str):
    fs, hadoop_path = locate(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    return _to_java_string_list(
        spark, _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )


def _to_java_string_list(spark: SparkSession, java_array):
    """Convert a Java array to a Java list of strings."""
    iterator_utils = _java_class(spark, "org.apache.commons.collections4.IteratorUtils")
    transformer_utils = _java_class(
        spark, "org.apache.commons.collections4.TransformerUtils"
    )
    items = iterator_utils.getIterator(java_array)
    to_string = transformer_utils.stringValueTransformer()
    return iterator_utils.toList(iterator_utils.transformedIterator(items, to_string))


def _paths_to_df(spark: SparkSession, listed) -> DataFrame:
    encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(listed, encoder).toDF(), spark
    ).toDF("path")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, hadoop_path = locate(spark, source)
    if exists(spark, target) or not fs.rename(hadoop_path, locate(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def depth(spark: SparkSession, folder: str) -> int:
    """Return the directory's depth below the file system root."""
    fs, hadoop_path = locate(spark, folder)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
