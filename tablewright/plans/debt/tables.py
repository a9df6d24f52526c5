"""Reporting views of the collections database, with English column names and shared per-case aggregates.

The status log is by far the largest table and can be heavily skewed towards one catch-all case. It is therefore always
aggregated to one row per case, with map-side partial aggregation, before being joined to any other large table. The
skew is also why it is not bucketed by case. The cases table is bucketed on load, so a join to it only shuffles the
aggregated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lit,
    struct,
    when,
)

from tablewright.operators.aggregates import ForeignKey, get_first_event
from tablewright.operators.joins import join_chain, lookup
from tablewright.sources.tables import BucketSpec, read_bucketed_table

SCHEMAS = {
    "procesos": "id bigint, acreedor bigint, deudorpos bigint, remitente bigint, receptor bigint, "
    "fecradicac date, fechainic date, cerrado boolean",
    "componentes": "id bigint, proceso bigint, tipo bigint, divisa bigint, monto decimal(20,6), fecha date",
    "bitacora": "proceso bigint, estado bigint, fecha date",
    "estados": "id bigint, nombre_es string, clase_es string",
    "datosloc": "id bigint, nombre string, zona bigint",
    "zonas": "id bigint, pais bigint",
    "catalogos": "id bigint, catalogo string, nombre_es string",
    "empresas": "id bigint, notas_conf string",
}

# Large tables are bucketed by their unique join key, where they have one.
BUCKET_KEYS = {"procesos": "id", "datosloc": "id"}

FOREIGN_KEYS = (
    ForeignKey("procesos", "acreedor", "datosloc"),
    ForeignKey("procesos", "deudorpos", "datosloc"),
    ForeignKey("procesos", "remitente", "empresas"),
    ForeignKey("procesos", "receptor", "empresas"),
    ForeignKey("componentes", "proceso", "procesos"),
    ForeignKey("componentes", "tipo", "catalogos"),
    ForeignKey("componentes", "divisa", "catalogos"),
    ForeignKey("bitacora", "proceso", "procesos"),
    ForeignKey("bitacora", "estado", "estados"),
    ForeignKey("datosloc", "zona", "zonas"),
    ForeignKey("zonas", "pais", "catalogos"),
)

# The status name that means paid in full, and the status classes that mean default. Both are matched exactly.
PAID_STATUS = "Cerrado. OBLIGACION CANCELADA en su TOTALIDAD."
DEFAULT_CLASSES = ("PROMESA ROTA", "PROCESO JUDICIAL")

TOTAL_TYPE = "decimal(38,6)"


def rename_status_log_columns(status_log: DataFrame) -> DataFrame:
    """Select the status log columns as ``case_id``, ``status_id`` and ``date``."""
    return status_log.selectExpr(
        "proceso AS case_id", "estado AS status_id", "fecha AS date"
    )


@dataclass(frozen=True)
class DebtTables:
    """Views over the source tables, which ``read`` loads by table name.

    ``agency_label`` is the ``empresas`` column used as the agency name. It defaults to a free-text notes field, which
    may contain sensitive data. ``name_tables`` maps ``country``, ``type`` or ``currency`` to its lookup table, for
    databases that use dedicated tables instead of ``catalogos``. ``case_buckets`` is the bucket spec of ``procesos``,
    if it is bucketed.
    """

    read: Callable[[str], DataFrame]
    paid_status: str = PAID_STATUS
    default_classes: tuple[str, ...] = DEFAULT_CLASSES
    agency_label: str = "notas_conf"
    name_tables: Mapping[str, str] = field(default_factory=dict)
    case_buckets: BucketSpec | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> DebtTables:
        """Create an instance that reads each table from ``NAME.parquet`` in ``folder``."""
        bucket_spec = BucketSpec.of_table(spark, folder, "procesos")
        return cls(
            lambda name: read_bucketed_table(spark, folder, name, SCHEMAS.get(name)),
            case_buckets=bucket_spec,
        )

    def per_case(self, aggregated_df: DataFrame) -> DataFrame:
        """Co-partition rows aggregated by ``case_id`` with the cases table, if it is bucketed."""
        return (
            self.case_buckets.aligned(aggregated_df, "case_id")
            if self.case_buckets
            else aggregated_df
        )

    @cached_property
    def cases(self) -> DataFrame:
        """The cases table. ``start_date`` is the filing date, falling back to the opening date."""
        return self.read("procesos").selectExpr(
            "id AS case_id",
            "acreedor AS creditor_id",
            "deudorpos AS debtor_id",
            "remitente AS sender_id",
            "receptor AS agency_id",
            "coalesce(fecradicac, fechainic) AS start_date",
            "cerrado AS closed",
        )

    @cached_property
    def components(self) -> DataFrame:
        return self.read("componentes").selectExpr(
            "id AS component_id",
            "proceso AS case_id",
            "tipo AS type_id",
            "divisa AS currency_id",
            "monto AS amount",
            "fecha AS date",
        )

    @cached_property
    def log(self) -> DataFrame:
        return rename_status_log_columns(self.read("bitacora"))

    @cached_property
    def statuses(self) -> DataFrame:
        return self.read("estados").select(
            col("id").alias("status_id"),
            col("clase_es").alias("status_class"),
            col("nombre_es").eqNullSafe(self.paid_status).alias("is_paid"),
            coalesce(col("clase_es").isin(*self.default_classes), lit(False)).alias(
                "is_default"
            ),
        )

    @cached_property
    def agencies(self) -> DataFrame:
        return self.read("empresas").select(
            col("id").alias("agency_id"), col(self.agency_label).alias("agency")
        )

    def names(self, kind: str, key_col: str, name_col: str) -> DataFrame:
        """Return the ``country``, ``type`` or ``currency`` lookup table with columns ``key_col`` and ``name_col``."""
        return self.read(self.name_tables.get(kind, "catalogos")).selectExpr(
            f"id AS {key_col}", f"nombre_es AS {name_col}"
        )

    def with_countries(
        self, cases: DataFrame, *roles: str, named: bool = False, how: str = "inner"
    ) -> DataFrame:
        """Add ``ROLE_country_id`` and ``ROLE_country`` for the creditor or debtor, and ``ROLE_name`` if ``named``.

        Cases with no matching party, zone or country are dropped unless ``how`` is ``left``.
        """
        parties = self.read("datosloc")
        zones = self.read("zonas")
        joins = []
        for role in roles:
            party_key = f"{role}_id"
            zone_key = f"{role}_zone_id"
            country_key = f"{role}_country_id"
            name_exprs = [f"nombre AS {role}_name"] if named else []
            joins.append(
                (
                    parties.selectExpr(
                        f"id AS {party_key}", f"zona AS {zone_key}", *name_exprs
                    ),
                    party_key,
                )
            )
            joins.append(
                (
                    zones.selectExpr(f"id AS {zone_key}", f"pais AS {country_key}"),
                    zone_key,
                )
            )
            joins.append(
                (self.names("country", country_key, f"{role}_country"), country_key)
            )
        return join_chain(cases, *joins, keys_from=self.cases, how=how)

    def entries(self, status_flag: str) -> DataFrame:
        """Return the log entries whose status has ``status_flag`` (``is_paid`` or ``is_default``) set."""
        return lookup(
            self.log,
            self.statuses.filter(status_flag).select("status_id"),
            "status_id",
            "left_semi",
        )

    def cases_with(self, status_flag: str) -> DataFrame:
        """Return the distinct ``case_id`` values with a log entry matching ``status_flag``."""
        return self.per_case(self.entries(status_flag).select("case_id").distinct())

    def payments(self) -> DataFrame:
        """Return the earliest ``paid_date`` of each case that was ever paid; null if no paid entry has a date."""
        return self.per_case(
            get_first_event(self.entries("is_paid"), "case_id", "date", "paid_date")
        )

    def history(self, count_all: bool = False) -> DataFrame:
        """Compute ``ever_paid``, ``paid_date`` and ``in_default`` for each case with a paid or default entry.

        With ``count_all``, include every case in the log and add ``n_entries``, its entry count across all statuses.
        """
        if count_all:
            entries = lookup(self.log, self.statuses, "status_id", "left")
        else:
            entries = lookup(
                self.log, self.statuses.filter("is_paid OR is_default"), "status_id"
            )
        history = entries.groupBy("case_id").agg(
            count("*").alias("n_entries"),
            bool_or("is_paid").alias("ever_paid"),
            F.min(when(col("is_paid"), col("date"))).alias("paid_date"),
            bool_or("is_default").alias("in_default"),
        )
        return self.per_case(history if count_all else history.drop("n_entries"))

    def claims(self) -> DataFrame:
        """Compute ``n_components`` and ``total_amount`` (summed across currencies) for each case with components."""
        total = F.sum("amount").cast(TOTAL_TYPE).alias("total_amount")
        return self.per_case(
            self.components.groupBy("case_id").agg(
                count("*").alias("n_components"), total
            )
        )

    def typed_claims(self) -> DataFrame:
        """Return ``claims`` plus ``types``, an array of the case's component ``count`` per ``type_id``.

        The array only includes types found in the lookup table, so it stays small however many components a case has.
        """
        known_types = self.names("type", "type_id", "type").select(
            "type_id", col("type_id").alias("known_id")
        )
        per_type = lookup(self.components, known_types, "type_id", "left").groupBy(
            "case_id", "known_id"
        )
        per_type = per_type.agg(
            count("*").alias("count"), F.sum("amount").alias("amount")
        )
        type_struct = when(
            col("known_id").isNotNull(),
            struct(col("known_id").alias("type_id"), "count"),
        )
        claims = per_type.groupBy("case_id").agg(
            F.sum("count").alias("n_components"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
            collect_list(type_struct).alias("types"),
        )
        return self.per_case(claims)

    def spans(self) -> DataFrame:
        """Return ``agency_id`` and the ``days`` from start to first payment for each case that has both dates."""
        paid_cases = self.cases.join(self.payments(), "case_id").dropna(
            subset=["start_date", "paid_date"]
        )
        return paid_cases.select(
            "case_id", "agency_id", datediff("paid_date", "start_date").alias("days")
        )
