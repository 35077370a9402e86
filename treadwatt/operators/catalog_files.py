"""Delivered catalog files: each is judged whole, and the newest good one of its kind is put into use.

A file is one JSON document in one row, so its checks are expressions over the parsed document: no
part of it is loaded unless all of it is good."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import UUID_PATTERN
from ..session import materialize
from .catalog import catalog_dimensions, current_catalog, put_into_use

LOADED, REJECTED = "loaded", "rejected"
REGISTRY, DEVICES = "registry", "devices"

# Dates and flags are read as text, so that only their exact forms pass.
_TILE = "tileId string, manufacturer string, size string, color string, installationDate string, lastInspectionDate string, isActive string"
_REGISTRY = (f"array<struct<manufacturers: array<string>, cities: array<struct<code: string, name: string, chokepoints: array<struct<"
             f"code: string, name: string, placeType: string, tileInstances: array<struct<{_TILE.replace(' string', ': string')}>>>>>>>>")
_DEVICES = "array<array<struct<id: string, name: string, dailyRequiredWh: double>>>"
_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedControlChars": "false"}


def _document(kind: str, schema: str) -> Column:
    """The one JSON value that the body of a file of ``kind`` is, else null. Inside brackets, text
    after the value breaks the JSON or makes it two."""
    parsed = F.from_json(F.when(F.col("kind") == kind, F.concat(F.lit("["), F.col("body"), F.lit("]"))), schema, _JSON)
    return F.when(F.size(parsed) == 1, parsed[0])


def _filled(row: Column, *fields: str) -> Column:
    condition = row.isNotNull()
    for field in fields:
        condition = condition & row[field].isNotNull()
    return condition


def _all(rows: Column, check: Callable[[Column], Column]) -> Column:
    """Whether ``rows`` is an array all of whose elements pass ``check``, which may be null for no."""
    return rows.isNotNull() & F.forall(rows, lambda row: F.coalesce(check(row), F.lit(False)))


def _date(text: Column) -> Column:
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & text.try_cast("date").isNotNull()


def _good_registry(doc: Column, place_types: list[str]) -> Column:
    def tile(t: Column) -> Column:
        return (_filled(t, "tileId", "manufacturer", "size", "color", "installationDate", "lastInspectionDate")
                & t["tileId"].rlike(UUID_PATTERN) & F.array_contains(doc["manufacturers"], t["manufacturer"])
                & _date(t["installationDate"]) & _date(t["lastInspectionDate"])
                & (t["isActive"].isNull() | F.lower(t["isActive"]).isin("true", "false")))

    def site(s: Column) -> Column:
        return _filled(s, "code", "name", "placeType") & s["placeType"].isin(place_types) & _all(s["tileInstances"], tile)

    def city(c: Column) -> Column:
        return _filled(c, "code", "name") & _all(c["chokepoints"], site)

    return _all(doc["manufacturers"], lambda name: name.isNotNull()) & _all(doc["cities"], city)


def _good_devices(doc: Column) -> Column:
    return _all(doc, lambda d: _filled(d, "id", "name", "dailyRequiredWh") & (F.trim(d["id"]) != "") & (F.trim(d["name"]) != "")
                & (d["dailyRequiredWh"] >= 0) & (d["dailyRequiredWh"] < float("inf")))


def judge_files(files: DataFrame, place_types: DataFrame) -> DataFrame:
    """Every file of ``files`` (``file_seq``, ``kind``, ``body``) with its ``status`` and, if it is
    loaded, the parsed ``registry`` or ``devices``.

    A registry file lists manufacturers and cities with their sites and tiles. It is rejected if it is
    not one such JSON object, lacks a field other than a tile's ``isActive``, or has an unknown place
    type, a tile id that is not a UUID, or a manufacturer that it doesn't list. A devices file is an
    array, rejected for a blank id or name or an unusable daily load. Other kinds are rejected."""
    codes = [row[0] for row in place_types.filter("code is not null").select("code").distinct().collect()]  # a fixed list of kinds of sites
    read = files.select("file_seq", "kind", _document(REGISTRY, _REGISTRY).alias("registry"), _document(DEVICES, _DEVICES).alias("devices"))
    good = F.coalesce(_good_registry(F.col("registry"), codes), F.lit(False)) | F.coalesce(_good_devices(F.col("devices")), F.lit(False))
    return read.withColumn("_good", good).select(
        "file_seq", "kind", F.when(F.col("_good"), F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
        *[F.when(F.col("_good"), F.col(c)).alias(c) for c in (REGISTRY, DEVICES)])


def file_report(judged: DataFrame) -> DataFrame:
    """One row per judged file with its status, what it holds, and whether it is the newest good file
    of its kind. Codes and tile ids that a file repeats count once."""
    cities = F.col("registry.cities")
    sites = F.flatten(F.transform(cities, lambda c: F.transform(c["chokepoints"], lambda s: F.concat(F.length(c["code"]), F.lit(" "), c["code"], s["code"]))))
    tiles = F.flatten(F.flatten(F.transform(cities, lambda c: F.transform(c["chokepoints"], lambda s: F.transform(s["tileInstances"], lambda t: F.lower(t["tileId"]))))))
    newest = judged.filter(F.col("status") == LOADED).groupBy("kind").agg(F.max("file_seq").alias("_newest"))

    def count(values: Column) -> Column:
        return F.when(values.isNotNull(), F.size(values)).otherwise(0).cast("long")

    return (judged.join(F.broadcast(newest), "kind", "left")  # one row for each of two kinds
            .select("file_seq", "kind", "status", count(F.array_distinct(F.transform(cities, lambda c: c["code"]))).alias("cities"),
                    count(F.array_distinct(sites)).alias("sites"), count(F.array_distinct(tiles)).alias("tiles"), count(F.col("devices")).alias("devices"),
                    F.coalesce(F.col("file_seq") == F.col("_newest"), F.lit(False)).alias("in_use")))


def registry_of(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The city entries, in document order, and the manufacturers of one registry file."""
    cities = judged.select(F.posexplode("registry.cities").alias("_pos", "c")).select(
        (F.col("_pos") + 1).cast("long").alias("entry_seq"), F.col("c.code").alias("code"), F.col("c.name").alias("name"),
        F.transform("c.chokepoints", lambda s: F.struct(s["code"].alias("code"), s["name"].alias("name"), s["placeType"].alias("placeType"), F.transform(
            s["tileInstances"], lambda t: F.struct(*[t[c].alias(c) for c in ("tileId", "manufacturer", "size", "color")], *[t[c].cast("date").alias(c) for c in ("installationDate", "lastInspectionDate")],
                                                   t["isActive"].cast("boolean").alias("isActive"))).alias("tileInstances"))).alias("chokepoints"))
    names = judged.select(F.posexplode("registry.manufacturers").alias("_pos", "name")).groupBy("name").agg((F.min("_pos") + 1).cast("long").alias("id"))
    return cities, names.select("id", "name")


def file_in_use(spark: SparkSession, target_dir: str) -> int:
    """The number of the file that the current catalog under ``target_dir`` comes from, or -1."""
    if not current_catalog(spark, target_dir):
        return -1
    newest = spark.read.parquet(os.path.join(target_dir, "complete")).agg(F.max_by("file_seq", "number")).first()[0]
    return -1 if newest is None else newest


def load_catalog_files(files: DataFrame, place_types: DataFrame, target_dir: str) -> DataFrame:
    """Judge delivered files and put the newest good ones into use; returns :func:`file_report`.

    City, site, manufacturer and tile tables go below ``target_dir``/registry and the device table
    below ``target_dir``/devices, each as a new version that readers see once it is complete (see
    ``current_catalog``). A catalog that stems from the same file or a newer one stays, and so does
    any catalog if no file is good."""
    spark = files.sparkSession
    judged = materialize(judge_files(files, place_types))
    report = file_report(judged)
    for kind, seq in [tuple(row) for row in report.filter("in_use").select("kind", "file_seq").collect()]:
        target = os.path.join(target_dir, kind)
        if seq <= file_in_use(spark, target):
            continue
        chosen = judged.filter((F.col("kind") == kind) & (F.col("file_seq") == seq))
        if kind == REGISTRY:
            registry, manufacturers = registry_of(chosen)
            put_into_use(catalog_dimensions(registry, place_types, manufacturers), target, seq)
        else:
            devices = chosen.select(F.inline("devices")).select("id", "name", F.col("dailyRequiredWh").alias("daily_required_wh"))
            put_into_use({"devices": devices}, target, seq)
    return report
