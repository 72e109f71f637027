"""User identity: resolution order and the environment fingerprint."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Row
from pyspark.sql import functions as F
from tallyspark.operators.events import backfill_user_identifier, resolve_user_identity


def _python_fingerprint(package, os_, release, arch, pyver, cpu):
    # the same document the client library hashes
    doc = {"package_name": package, "os": os_, "os_version": release, "architecture": arch, "python_version": pyver}
    if cpu is not None:
        doc["cpu_count"] = cpu
    return hashlib.sha256(json.dumps(doc, sort_keys=True).encode("utf-8")).hexdigest()


def test_identity_order_skips_blanks(spark):
    # identifiers made up for the test
    rows = [Row(id="1", user_identifier="u", installation_id="i", fingerprint_hash="f"),
            Row(id="2", user_identifier="  ", installation_id="i", fingerprint_hash="f"),
            Row(id="3", user_identifier=None, installation_id="", fingerprint_hash="f"),
            Row(id="4", user_identifier=None, installation_id=None, fingerprint_hash=None)]
    df = spark.createDataFrame(rows)
    got = {r["id"]: (r["user_key"], r["source"]) for r in resolve_user_identity(df).collect()}
    assert got == {"1": ("u", "user_identifier"), "2": ("i", "installation_id"),
                   "3": ("f", "fingerprint_hash"), "4": (None, None)}
    full = df.select("*", F.lit("pkg").alias("package_name"), F.lit("Linux").alias("os_type"),
                     F.lit("6.1").alias("os_version"), F.lit("x86_64").alias("architecture"),
                     F.lit("3.12.1").alias("python_version"), F.lit(4).alias("cpu_count"))
    filled = {r["id"]: r["user_identifier"] for r in backfill_user_identifier(full).collect()}
    assert filled["4"] == _python_fingerprint("pkg", "Linux", "6.1", "x86_64", "3.12.1", 4)
    assert filled["2"] == "i"
