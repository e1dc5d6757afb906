"""The car-sales warehouse: seven simple dimensions, three snowflaked ones and the
orders fact, keyed densely in natural-key order and checked before publication."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from starforge.operators.keys import lookup_key, number_members
from starforge.operators.quality import ForeignKey
from starforge.operators.sizing import Sized, measured
from starforge.schemas import FACT_COLUMNS


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension built from distinct tuples of ``columns`` (source -> stored name).

    ``lookups`` replace a natural column by the key of another dimension:
    (stored column, dimension name, key column). ``drop_all_null`` leaves out
    the tuple that is NULL in every column.
    """
    name: str
    key: str
    columns: dict[str, str]
    lookups: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)
    drop_all_null: bool = True

    @property
    def natural(self) -> list[str]:
        return list(self.columns.values())

    @property
    def stored_columns(self) -> list[str]:
        replaced = {col: key for col, _, key in self.lookups}
        return [self.key] + [replaced.get(c, c) for c in self.natural]


SIMPLE_DIMENSIONS = [
    DimensionSpec("dim_showroom", "showroom_id", {
        "showroom_name": "showroom_name", "showroom_address": "showroom_address",
        "showroom_pincode": "showroom_pincode", "showroom_phone": "showroom_phone"}),
    DimensionSpec("dim_payment_method", "payment_method_id", {"payment_method": "payment_method"}),
    DimensionSpec("dim_order_status", "order_status_id", {"order_status": "order_status"}),
    DimensionSpec("dim_color", "color_id", {"color": "color"}),
    DimensionSpec("dim_gender", "gender_id", {"gender": "gender"}),
    DimensionSpec("dim_marital_status", "marital_status_id", {"marital_status": "marital_status"}),
    DimensionSpec("dim_department", "department_id", {"sales_rep_department": "department_name"}),
]

SNOWFLAKED_DIMENSIONS = [
    DimensionSpec("dim_sales_rep", "sales_rep_id", {
        "sales_rep_name": "sales_rep_name", "sales_rep_phone": "sales_rep_phone",
        "sales_rep_email": "sales_rep_email", "sales_rep_department": "sales_rep_department"},
        lookups=(("sales_rep_department", "dim_department", "department_id"),), drop_all_null=False),
    DimensionSpec("dim_car", "car_id", {
        "make": "make", "model": "model", "engine_type": "engine_type", "mileage": "mileage",
        "fuel_type": "fuel_type", "price": "price", "color": "color"},
        lookups=(("color", "dim_color", "color_id"),), drop_all_null=False),
    DimensionSpec("dim_customer", "customer_id", {
        "customer_name": "customer_name", "customer_age": "customer_age",
        "customer_email": "customer_email", "customer_phone": "customer_phone",
        "customer_address": "customer_address", "gender": "gender", "marital_status": "marital_status"},
        lookups=(("gender", "dim_gender", "gender_id"),
                 ("marital_status", "dim_marital_status", "marital_status_id")), drop_all_null=False),
]

SPECS = {s.name: s for s in SIMPLE_DIMENSIONS + SNOWFLAKED_DIMENSIONS}

# Which simple dimensions each snowflaked dimension needs, and what the fact needs.
DIMENSION_DEPENDENCIES = [(s.name, d) for s in SNOWFLAKED_DIMENSIONS for _, d, _ in s.lookups]
FACT_DIMENSIONS = ["dim_car", "dim_customer", "dim_order_status", "dim_payment_method",
                   "dim_sales_rep", "dim_showroom"]

# Natural tuples the fact matches on: fact column -> dimension column.
FACT_LOOKUPS = [
    ("dim_car", "car_id", {c: c for c in SPECS["dim_car"].natural}, True),
    ("dim_customer", "customer_id", {c: c for c in SPECS["dim_customer"].natural}, True),
    ("dim_order_status", "order_status_id", {"order_status": "order_status"}, False),
    ("dim_sales_rep", "sales_rep_id", {c: c for c in SPECS["dim_sales_rep"].natural}, True),
    ("dim_payment_method", "payment_method_id", {"payment_method": "payment_method"}, False),
    ("dim_showroom", "showroom_id", {c: c for c in SPECS["dim_showroom"].natural}, True),
]

RELATIONSHIPS = [
    ForeignKey("fact_orders", "car_id", "dim_car", "car_id"),
    ForeignKey("fact_orders", "customer_id", "dim_customer", "customer_id"),
    ForeignKey("fact_orders", "order_status_id", "dim_order_status", "order_status_id"),
    ForeignKey("fact_orders", "sales_rep_id", "dim_sales_rep", "sales_rep_id"),
    ForeignKey("fact_orders", "payment_method_id", "dim_payment_method", "payment_method_id"),
    ForeignKey("fact_orders", "showroom_id", "dim_showroom", "showroom_id"),
    ForeignKey("dim_car", "color_id", "dim_color", "color_id"),
    ForeignKey("dim_customer", "gender_id", "dim_gender", "gender_id"),
    ForeignKey("dim_customer", "marital_status_id", "dim_marital_status", "marital_status_id"),
    ForeignKey("dim_sales_rep", "department_id", "dim_department", "department_id"),
]

# Declared column constraints of the stored warehouse.
NOT_NULL = {
    "dim_color": ["color"], "dim_gender": ["gender"], "dim_marital_status": ["marital_status"],
    "dim_order_status": ["order_status"], "dim_payment_method": ["payment_method"],
    "dim_department": ["department_name"],
    "dim_showroom": ["showroom_name", "showroom_address", "showroom_pincode", "showroom_phone"],
    "dim_sales_rep": ["sales_rep_name", "sales_rep_phone", "sales_rep_email"],
    "dim_customer": ["customer_name"],
}
MAX_LENGTH = {"dim_customer": {"customer_name": 100, "customer_phone": 20}}
DEFAULT_MAX_LENGTH = 255


class Dimension:
    """A keyed dimension: its members with their natural values, and the dimensions they refer to."""

    def __init__(self, spec: DimensionSpec, keyed: Sized, others: dict[str, Dimension]):
        self.spec = spec
        self.keyed = keyed
        self.parents = {name: others[name] for _, name, _ in spec.lookups}

    @property
    def rows(self) -> int:
        return self.keyed.rows

    def stored(self) -> DataFrame:
        """The dimension as stored: key, attributes and keys of other dimensions."""
        df = self.keyed.df
        for column, name, key in self.spec.lookups:
            parent = self.parents[name]
            df = lookup_key(df, parent.keyed, {column: parent.spec.natural[0]}, key, null_safe=False, keep=True)
        return df.select(*self.spec.stored_columns)


def any_present(cols: list[str]):
    """True when at least one of ``cols`` is not NULL (types may differ)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])


def distinct_members(transformed: DataFrame, spec: DimensionSpec) -> DataFrame:
    members = transformed.select(*[F.col(s).alias(t) for s, t in spec.columns.items()]).distinct()
    if spec.drop_all_null:
        members = members.filter(any_present(spec.natural))
    return members


def keyed_members(transformed: DataFrame, specs: list[DimensionSpec]) -> dict[str, Sized]:
    """Distinct, densely keyed members of several dimensions from one scan and one numbering.

    A grouping set per dimension computes every dimension's distinct tuples in
    a single aggregation; partial aggregation collapses repeated tuples before
    the shuffle. Columns of wide dimensions come first, so the common sort order
    is each dimension's natural one.
    """
    sources = list(dict.fromkeys(c for spec in sorted(specs, key=lambda s: -len(s.columns)) for c in spec.columns))
    bit = {c: 1 << (len(sources) - 1 - i) for i, c in enumerate(sources)}
    ids = {spec.name: sum(bit[c] for c in sources if c not in spec.columns) for spec in specs}
    members = transformed.groupingSets([list(spec.columns) for spec in specs], *sources).agg(
        F.grouping_id().alias("_gid"))
    for spec in specs:
        if spec.drop_all_null:
            members = members.filter((F.col("_gid") != ids[spec.name]) | any_present(list(spec.columns)))
    numbered, stats = number_members(members, sources, "_key", "_gid", list(ids.values()))
    return {spec.name: Sized(numbered.filter(F.col("_gid") == ids[spec.name]).select(
        F.col("_key").alias(spec.key), *[F.col(s).alias(t) for s, t in spec.columns.items()]),
        *stats[ids[spec.name]]) for spec in specs}


def build_dimensions(transformed: DataFrame, specs: list[DimensionSpec],
                     built: dict[str, Dimension] | None = None) -> dict[str, Dimension]:
    """Key several dimensions; parents named in ``lookups`` must be in ``built`` or ``specs``."""
    members = keyed_members(transformed, specs)
    done = dict(built or {})
    for spec in sorted(specs, key=lambda s: len(s.lookups)):
        done[spec.name] = Dimension(spec, members[spec.name], done)
    return {s.name: done[s.name] for s in specs}


def restored_dimensions(stored: dict[str, DataFrame], built: dict[str, Dimension] | None = None) -> dict[str, Dimension]:
    """Stored dimensions with the natural values behind their keys, ready for lookups."""
    done = dict(built or {})
    for spec in sorted((SPECS[name] for name in stored), key=lambda s: len(s.lookups)):
        df = stored[spec.name]
        for column, name, key in spec.lookups:
            parent = done[name].keyed.for_join()
            parent = parent.select(F.col(key).alias("_parent"), F.col(done[name].spec.natural[0]).alias(column))
            df = df.join(parent, F.col(key) == F.col("_parent"), "left").drop("_parent", key)
        done[spec.name] = Dimension(spec, measured(df.select(spec.key, *spec.natural)), done)
    return {name: done[name] for name in stored}


def build_simple_dimensions(transformed: DataFrame, names: list[str] | None = None) -> dict[str, Dimension]:
    wanted = names or [s.name for s in SIMPLE_DIMENSIONS]
    return build_dimensions(transformed, [s for s in SIMPLE_DIMENSIONS if s.name in wanted])


def build_all_dimensions(transformed: DataFrame) -> dict[str, Dimension]:
    """All ten dimensions from one scan of the transformed sales."""
    return build_dimensions(transformed, SIMPLE_DIMENSIONS + SNOWFLAKED_DIMENSIONS)


def build_fact(transformed: DataFrame, dims: dict[str, Dimension], also: list[str] | None = None) -> DataFrame:
    """One fact row per transformed row with six dimension keys, and the columns that ``also`` names
    (``record_id`` is the sale's own number).

    Composite tuples match NULL-safely on the whole natural tuple, so a row
    finds at most one member; a wholly NULL tuple gets a NULL key. Small
    dimensions are broadcast by checked size; large ones shuffle-join.
    """
    # The raw car_id is an extract row counter; the fact's car_id is the dimension key.
    df = transformed.withColumnRenamed("car_id", "record_id")
    # Broadcastable lookups first, the shuffled ones last.
    ordered = sorted(FACT_LOOKUPS, key=lambda l: (dims[l[0]].rows, l[0]))
    for dim_name, key, on, null_safe in ordered:
        dim = dims[dim_name]
        lookup_df = dim.keyed
        if null_safe and len(on) > 1:
            marker = any_present(list(on))
            df = df.withColumn("_has_tuple", marker)
            on = {**on, "_has_tuple": "_true"}
            lookup_df = Sized(dim.keyed.df.withColumn("_true", F.lit(True)), dim.keyed.rows,
                              dim.keyed.size_bytes + dim.keyed.rows)
        df = lookup_key(df, lookup_df, on, key, null_safe=null_safe, keep=True)
        if "_has_tuple" in df.columns:
            df = df.drop("_has_tuple")
    return df.select(*[F.col(c).cast("string").alias(c) if c == "warranty_period" else F.col(c)
                       for c in [*FACT_COLUMNS, *(also or [])]])


def fact_lookup_tables(dims: dict[str, Dimension], fact: DataFrame) -> dict[str, DataFrame]:
    tables = {n: d.stored() for n, d in dims.items()}
    tables["fact_orders"] = fact
    return tables
