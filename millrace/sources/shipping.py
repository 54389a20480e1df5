"""Distribute the library so that tasks can import it on executors where it is not installed."""

from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_ARCHIVE = "millrace-code.zip"


def distribute_library(spark: SparkSession) -> None:
    """Zip the library's source and add it to the application once, for all current and future executors."""
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    archive_path = Path(SparkFiles.getRootDirectory(), "shipped", _ARCHIVE)
    archive_path.parent.mkdir(exist_ok=True)
    with ZipFile(archive_path, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark.sparkContext.addPyFile(str(archive_path))
