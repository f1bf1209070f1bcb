"""Path utilities and whole-file I/O for the shared file system."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BYTES_PER_BATCH = 32 << 20
_ROWS_PER_BATCH = 10_000
_FILE_SAMPLE_SIZE = 100


class SharedPath:
    """A driver-side path backed by the Hadoop FileSystem API, so it resolves the same way as in Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._name = self._path.toString()

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme, suitable for passing to executors."""
        return self._name

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, without overwriting an existing one."""
        temp_path = SharedPath(
            self._spark, f"{posixpath.dirname(self._name)}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(self._name)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the input file size of ``df`` without running a Spark job. Large file sets are estimated from a sample."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    sampled_bytes = sum(
        SharedPath(df.sparkSession, unquote(file)).size() for file in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI qualified by ``SharedPath``. For use on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def flat_map_with_filesystem(
    df: DataFrame,
    base_dir: str,
    func: Callable[[FileSystem, str, dict], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over ``df`` on executors, passing it the file system, the path of ``base_dir`` and each row."""
    base_uri = str(SharedPath(df.sparkSession, base_dir))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(base_uri)
        buffer, buffered_bytes = [], 0
        for record in (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(fs, root, row)
        ):
            buffer.append(record)
            buffered_bytes += len(record.get("content", b""))
            if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_content(df: DataFrame, base_dir: str) -> DataFrame:
    """Add a ``content`` column with the bytes of the file at each row's ``path``, relative to ``base_dir``."""

    def read_file(fs: FileSystem, root: str, row: dict) -> Iterator[dict]:
        with fs.open_input_file(f"{root}/{row['path']}") as stream:
            yield row | {"content": stream.read()}

    return flat_map_with_filesystem(
        df, base_dir, read_file, f"{df.schema.toNullable().toDDL()}, content binary"
    )


def write_file_atomically(fs: FileSystem, root: str, name: str, content: bytes) -> None:
    """Write ``root/name`` from an executor via a temp file, so a failed or retried task leaves no partial target."""
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    target_path = f"{root}/{name}"
    fs.create_dir(posixpath.dirname(target_path))
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, target_path)
