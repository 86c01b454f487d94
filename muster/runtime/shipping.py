"""Make this package importable on executors that do not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from muster.runtime.storage import create_scratch_dir, write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it with ``addPyFile``, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{create_scratch_dir(spark, 'code')}/{_PACKAGE_DIR.name}-code.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)
