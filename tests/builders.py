"""Small inputs for the tests. Every object, response and model here is made up."""

import json
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flybyte import schema
from flybyte.dates import shift
from flybyte.ml.nodes import build_ensemble
from flybyte.operators.features import with_derived_features
from flybyte.sources.scratch import create_small_df
from flybyte.sources.tables import SCHEMAS
from flybyte.store.registry import ModelRecord, ModelRegistry

ABSENT = object()
TODAY = date(2025, 6, 30)
NOON = datetime(2025, 6, 30, 12, tzinfo=UTC)
NAN = float("nan")

Record = dict[str, Any]


def day(offset: int) -> date:
    return shift(TODAY, offset)


def _apply_overrides(defaults: Record, changes: Record) -> Record:
    return {
        key: value for key, value in (defaults | changes).items() if value is not ABSENT
    }


def approach(
    on: Any = "2025-06-30", velocity: Any = "40000", distance: Any = "2e6"
) -> Record:
    motion = {
        "relative_velocity": _apply_overrides({}, {"kilometers_per_hour": velocity}),
        "miss_distance": _apply_overrides({}, {"kilometers": distance}),
    }
    return _apply_overrides(motion, {"close_approach_date": on})


def diameter(least: Any = 0.2, greatest: Any = 0.6) -> Record:
    sizes = {"estimated_diameter_min": least, "estimated_diameter_max": greatest}
    return {"kilometers": _apply_overrides({}, sizes)}


def orbit(moid: Any = ".04", **changes: Any) -> Record:
    defaults = {
        "eccentricity": ".3",
        "inclination": "7",
        "first_observation_date": "2011-03-04",
    }
    return _apply_overrides(defaults, {"minimum_orbit_intersection": moid, **changes})


def neo(object_id: Any = "a", **changes: Any) -> Record:
    defaults = {
        "name": "Pebble",
        "absolute_magnitude_h": 21.0,
        "estimated_diameter": diameter(),
        "is_sentry_object": False,
        "is_potentially_hazardous_asteroid": True,
        "close_approach_data": [approach()],
        "orbital_data": orbit(),
    }
    return _apply_overrides(defaults, {"id": object_id, **changes})


def _response(response_id: int, document: Any, changes: Record) -> Record:
    call = {"response_id": response_id, "fetched_at": NOON, "http_status": 200}
    return {**call, "body": json.dumps(document), **changes}


def feed_response(response_id: int, *objects: Any, **changes: Any) -> Record:
    document = {"near_earth_objects": {"2025-06-30": list(objects)}}
    return _response(
        response_id, document, {"start_date": TODAY, "end_date": TODAY, **changes}
    )


def lookup_response(response_id: int, found: Record, **changes: Any) -> Record:
    return _response(response_id, found, {"asteroid_id": found.get("id"), **changes})


def catalog_response(
    response_id: int, page: int, *objects: Any, total_pages: int = 10, **changes: Any
) -> Record:
    document = {
        "page": {"total_pages": total_pages},
        "near_earth_objects": list(objects),
    }
    return _response(response_id, document, {"page_number": page, **changes})


def flat_row(object_id: str | None = "a", on: Any = TODAY, **changes: Any) -> Record:
    return {
        **dict.fromkeys(schema.ORBITAL_FEATURES, 1.0),
        "asteroid_id": object_id,
        "name": "Pebble",
        "close_approach_date": on,
        "first_observation_date": date(2011, 3, 4),
        "est_diameter_min_km": 0.1,
        "est_diameter_max_km": 0.3,
        "absolute_magnitude_h": 21.0,
        "relative_velocity_kmh": 50_000.0,
        "miss_distance_km": 1_000_000.0,
        "is_sentry_object": 0,
        "moid_au": 0.04,
        "is_potentially_hazardous": 1,
        **changes,
    }


def parsed_row(
    seq: int, object_id: Any = "a", on: Any = "2025-06-30", **changes: Any
) -> Record:
    log = {"ingest_seq": seq, "landed_at": NOON, "first_observation_date": "2011-03-04"}
    return flat_row(object_id, on, **log | changes)


def prediction(
    object_id: str = "a", on: date = TODAY, p: float = 0.9, **changes: Any
) -> Record:
    verdict = {"predicted_hazardous": int(p > 0.5), "hazard_probability": p}
    origin = {"model_version": "1", "source": schema.SOURCE_KNOWN}
    return flat_row(object_id, on, **verdict | origin | changes)


def population(n: int, seed: int = 0) -> list[Record]:
    """Objects that are hazardous exactly when large and close, with gaps in the other features."""
    chance = random.Random(seed)
    rows = []
    for number in range(n):
        magnitude = chance.uniform(17, 27)
        moid = chance.uniform(0, 0.12)
        measures = {
            "absolute_magnitude_h": magnitude,
            "moid_au": moid,
            "eccentricity": chance.choice([None, chance.random()]),
            "relative_velocity_kmh": chance.choice([None, chance.uniform(1e4, 9e4)]),
            "is_potentially_hazardous": int(magnitude <= 22 and moid <= 0.05),
        }
        rows.append(flat_row(f"o{number}", day(-chance.randrange(60)), **measures))
    return rows


def stump(
    tree: int,
    feature: str,
    threshold: float,
    below: float,
    above: float,
    missing: str = "yes_node",
) -> list[Record]:
    """The nodes of a tree with one split."""
    root = 3 * tree
    routes = {"yes_node": root + 1, "no_node": root + 2}
    split = {
        "feature": feature,
        "threshold": threshold,
        "missing_node": routes[missing],
        **routes,
    }
    return [
        leaf(tree, root, 0.0, depth=0) | split | {"gain": tree + 1.0},
        leaf(tree, root + 1, below),
        leaf(tree, root + 2, above),
    ]


def leaf(tree: int, node_id: int, value: float, depth: int = 1) -> Record:
    place = {"model_version": "1", "tree_index": tree, "node_depth": depth}
    itself = dict.fromkeys(("node_id", "yes_node", "no_node", "missing_node"), node_id)
    values = {"threshold": 0.0, "leaf_value": value, "gain": 0.0, "cover": 1.0}
    return {**place, **itself, **values, "feature": "leaf"}


LOW_MOID_HAZARD_STUMP = stump(0, "moid_au", 0.05, below=2.0, above=-2.0)


def register(
    registry: ModelRegistry,
    nodes: list[Record] = LOW_MOID_HAZARD_STUMP,
    cutoff: date | None = None,
    promote: bool = True,
    **metrics: float | None,
) -> ModelRecord:
    ensemble = build_ensemble(nodes, schema.MODEL_FEATURES, base_margin=0.0)
    record = registry.register(
        records_to_df(nodes, schema.NODE_SCHEMA), ensemble, {}, metrics, cutoff
    )
    if promote:
        registry.promote(record.version)
    return record


def table(rows: Iterable[tuple], columns: str | StructType) -> DataFrame:
    return create_small_df(SparkSession.active(), list(rows), columns)


def records_to_df(rows: Iterable[Mapping[str, Any]], columns: StructType) -> DataFrame:
    return table(
        (tuple(row.get(name) for name in columns.names) for row in rows), columns
    )


def feed(*rows: Record) -> DataFrame:
    return records_to_df(rows, schema.FEED_RESPONSE_SCHEMA)


def lookups(*rows: Record) -> DataFrame:
    return records_to_df(rows, schema.LOOKUP_RESPONSE_SCHEMA)


def catalog(*rows: Record) -> DataFrame:
    return records_to_df(rows, schema.CATALOG_RESPONSE_SCHEMA)


def parsed(*rows: Record) -> DataFrame:
    return records_to_df(rows, schema.PARSED_SCHEMA)


def features(*rows: Record) -> DataFrame:
    return with_derived_features(records_to_df(rows, schema.FLAT_SCHEMA))


def predictions(*rows: Record) -> DataFrame:
    return records_to_df(rows, schema.PREDICTION_SCHEMA)


def append_input_file(folder: Path, name: str, *rows: Record) -> None:
    """Add one Parquet file to an input table."""
    target = folder / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    content = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
    # A running stream skips hidden files, and so never sees half of one.
    pq.write_table(content, target / "_landing")
    (target / "_landing").rename(target / f"{uuid.uuid4().hex}.parquet")


def values(rows: DataFrame, *columns: str) -> list:
    """The rows as sorted tuples, or as plain values if one column is named."""
    fetched = sorted(
        map(tuple, rows.select(*columns or "*").collect()), key=_nulls_first_key
    )
    return [row[0] for row in fetched] if len(columns) == 1 else fetched


def only(rows: DataFrame) -> Record:
    (row,) = rows.collect()
    return row.asDict()


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
