"""Where jobs write, and how they reach the database.

Jobs that write tables put them under the shared folder named by the
session's ``spark.checkpoint.dir`` (``SparkContext.getCheckpointDir``), never
under a machine-local temporary folder, so that any executor and any rerun
can read them. Each job run takes a fresh subfolder.

Database exports read the JDBC URL, driver and credentials from the session
settings ``spark.bidlens.jdbc.url``, ``spark.bidlens.jdbc.driver``,
``spark.bidlens.jdbc.user`` and ``spark.bidlens.jdbc.password``. Without a URL
they use an in-memory Derby database embedded in the Spark JVM, which only
that process sees: right for local runs and tests, not for a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_JDBC_URL = "jdbc:derby:memory:bidlens;create=true"
_DRIVERS = {
    "jdbc:derby:": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
    "jdbc:mysql:": "com.mysql.cj.jdbc.Driver",
    "jdbc:postgresql:": "org.postgresql.Driver",
}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; jobs that write or checkpoint need one.

    A cluster session must name it in ``spark.checkpoint.dir``. A local-mode
    session without one (a single machine, as in tests) gets a fresh folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote (Spark Connect) session: only the setting is visible
    if sc is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError(
                "this job writes tables: set spark.checkpoint.dir to a folder all executors share"
            )
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "this job writes tables: set spark.checkpoint.dir to a folder all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidlens-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/bidlens/{job}/{uuid.uuid4().hex}"


def jdbc_settings(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """The JDBC URL and connection properties configured for the session."""
    url = spark.conf.get("spark.bidlens.jdbc.url", None)
    if not url:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("this job writes to a database: set spark.bidlens.jdbc.url")
        url = DEFAULT_JDBC_URL
    props: dict[str, str] = {}
    driver = spark.conf.get("spark.bidlens.jdbc.driver", None)
    if not driver:
        driver = next((d for prefix, d in _DRIVERS.items() if url.startswith(prefix)), None)
    if driver:
        props["driver"] = driver
    for key in ("user", "password"):
        value = spark.conf.get(f"spark.bidlens.jdbc.{key}", None)
        if value:
            props[key] = value
    return url, props
