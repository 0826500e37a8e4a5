"""Query interface for selecting and aggregating attributes of the sales star schema.

Reports request columns from a :class:`Star` by name, so they run unchanged on staged lines, the fact table
or a stored aggregate table. Columns already present on the lines are used as is. The rest are derived
from the specs in ``columns.py``, joining only the dimensions they require.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.errors import TableNotReadyError
from cratehouse.operators.groupings import totals_by_each
from cratehouse.operators.joins import lookup
from cratehouse.operators.series import fill_missing_periods, period_start
from cratehouse.operators.sizes import broadcast_if_small, can_broadcast_dimension
from cratehouse.periods import Years
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.releases import ReleaseRegistry
from cratehouse.sources.store import TableStore
from cratehouse.warehouse import columns
from cratehouse.warehouse.columns import ColumnSpec
from cratehouse.warehouse.live import all_sales
from cratehouse.warehouse.lookups import Lookups, StagedLookups, StoredLookups, pinned
from cratehouse.warehouse.sales import join_prices, union_sales

MEASURES = ("quantity", "liters", "amount")
CATALOGUE_TABLES = ("dim_category", "dim_presentation", "dim_product")

_KEYED_BY_SOURCE_IDS = ("fact_sales", "dim_customer", "dim_employee")


@dataclass(frozen=True)
class Star:
    """A star schema of sales ``lines`` and their dimension ``lookups``.

    Lines reference a dimension either by source id, such as ``customer_id``, or by dimension key.
    """

    lines: DataFrame
    lookups: Lookups

    @classmethod
    def from_staging(cls, spark: SparkSession, folder: str) -> "Star":
        """Build a star from both systems' staged sales, resolving keys and prices at query time."""
        staged = Inputs(spark, folder)
        return cls(
            union_sales(staged.read("sales_history"), staged.read("sales_current")),
            StagedLookups(staged),
        )

    @classmethod
    def from_warehouse(cls, spark: SparkSession, folder: str) -> "Star":
        """Build a star from stored and streamed sales. The warehouse tables must come from the same load."""
        store = TableStore(spark, folder)
        # Individually loaded tables have no label. This is safe for natural keys, but not for catalogue surrogate keys.
        catalogue_labels = set(map(store.label, CATALOGUE_TABLES)) - {None}
        if (
            len(catalogue_labels) > 1
            or len(
                set(
                    filter(
                        None,
                        [*catalogue_labels, *map(store.label, _KEYED_BY_SOURCE_IDS)],
                    )
                )
            )
            > 1
        ):
            raise TableNotReadyError(
                f"a load of {folder} is under way or has stopped; resume it first"
            )
        return cls(all_sales(store), StoredLookups(store))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Star":
        """The star of a folder that holds a loaded warehouse, releases of one, or staged tables."""
        store = ReleaseRegistry(spark, folder).offered()
        return (
            cls.from_warehouse(spark, store.folder)
            if store.has("fact_sales")
            else cls.from_staging(spark, folder)
        )

    def pinned(self) -> "Star":
        """Return a copy pinned to one snapshot, so repeated queries do not list or clean tables again."""
        return replace(self, lookups=pinned(self.lookups))

    def where(self, condition: Column | str) -> "Star":
        """Filter the lines by a condition on their columns, including those added with :meth:`attach`."""
        return replace(self, lines=self.lines.where(condition))

    def between(self, start: date, end: date) -> "Star":
        """Filter to sales from ``start`` to ``end`` inclusive, pruning year partitions of a stored fact table."""
        condition = f"sale_date >= DATE'{start}' AND sale_date <= DATE'{end}'"
        if "sale_year" in self.lines.columns:
            condition += f" AND sale_year >= {start.year} AND sale_year <= {end.year}"
        return self.where(condition)

    def during(self, years: Years) -> "Star":
        """Filter to sales within ``years``, which excludes null and placeholder dates."""
        return self.between(years.start, years.end)

    def attach(self, *names: str, **custom: Column) -> "Star":
        """Add named attributes for filtering and ``custom`` columns for grouping or aggregation."""
        lines = (
            self.sales(*self.lines.columns, *self._recipes(names))
            if names
            else self.lines
        )
        return replace(self, lines=lines.withColumns(custom) if custom else lines)

    def sales(self, *names: str, tasks: int | None = None) -> DataFrame:
        """Select the named columns, returning exactly one row per line. See :func:`lookup` for ``tasks``."""
        df = self._join_people(names, skewed_like=self.lines, tasks=tasks)
        return self._join_catalogue(df, self._recipes(names).values()).select(
            *self._columns(names)
        )

    def totals(
        self, by: Sequence[str], measures: Sequence[str] = MEASURES
    ) -> DataFrame:
        """Aggregate ``measures`` for each ``by`` group with sales, or return the grand total if ``by`` is empty.

        A measure is a numeric column of the lines or one of ``columns.AGGREGATES``. If the customer or employee
        dimension is too large to broadcast, the lines are pre-aggregated by its join key before the join.
        """
        grain = self._first_grain(by)
        if grain == list(by):
            aggs = _select_specs(
                measures, columns.resolve_aggregates(self.lines.columns)
            )
            return self._aggregate(
                self._join_people(by, skewed_like=self.lines), by, aggs
            )
        return self._roll_up(self.totals(grain, measures), by, measures)

    def totals_by_each(
        self, groupings: Sequence[Sequence[str]], measures: Sequence[str] = MEASURES
    ) -> list[DataFrame]:
        """Compute :meth:`totals` for each grouping set in a single scan of the lines."""
        grains = [self._first_grain(by) for by in groupings]
        names = sorted(set().union(*grains))
        specs = self._recipes(names)
        aggs = _select_specs(measures, columns.resolve_aggregates(self.lines.columns))
        df = self._join_catalogue(
            self._join_people(names, self.lines), [*specs.values(), *aggs.values()]
        )
        df = df.withColumns({name: spec.expression() for name, spec in specs.items()})
        results = totals_by_each(
            df, grains, [spec.expression().alias(name) for name, spec in aggs.items()]
        )
        return [
            totals if grain == list(by) else self._roll_up(totals, by, measures)
            for by, grain, totals in zip(groupings, grains, results)
        ]

    def series(
        self,
        by: Sequence[str],
        measures: Sequence[str],
        years: Years,
        grain: str = "month",
    ) -> DataFrame:
        """Return totals per ``period`` in ``years`` for each ``by`` group with sales, zero-filling missing periods."""
        with_period = self.during(years).attach(period=period_start("sale_date", grain))
        return fill_missing_periods(
            with_period.totals([*by, "period"], measures), by, measures, years, grain
        )

    def _first_grain(self, by: Sequence[str]) -> list[str]:
        """Return the pre-aggregation grain: ``by``, with join keys replacing non-broadcastable dimension attributes."""
        large_dims = [
            dimension
            for dimension, dim_df in self._people(by).items()
            if not can_broadcast_dimension(dim_df)
        ]
        deferred = {
            name for name, spec in self._recipes(by).items() if spec.needs in large_dims
        }
        date_cols = ["sale_date"] if deferred & columns.POINT_IN_TIME_ATTRIBUTES else []
        return list(
            dict.fromkeys(
                [
                    *(name for name in by if name not in deferred),
                    *map(self._link, large_dims),
                    *date_cols,
                ]
            )
        )

    def _roll_up(
        self, totals: DataFrame, by: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        summary = replace(self, lines=totals)
        # Pre-aggregated rows can still be skewed if the grain includes a second high-cardinality key, such as invoice.
        may_be_skewed = (
            len(columns.HIGH_CARDINALITY_ATTRIBUTES.intersection(totals.columns)) > 1
        )
        joined = summary._join_people(
            by, skewed_like=self.lines if may_be_skewed else None
        )
        return summary._aggregate(joined, by, columns.build_rollup_specs(measures))

    def _recipes(self, names: Iterable[str]) -> dict[str, ColumnSpec]:
        """Return column specs for the requested attributes that are missing from the lines."""
        return _select_specs(
            [name for name in names if name not in self.lines.columns],
            columns.ATTRIBUTES,
        )

    def _columns(self, names: Sequence[str]) -> list[Column | str]:
        specs = self._recipes(names)
        return [
            specs[name].expression().alias(name) if name in specs else name
            for name in names
        ]

    def _link(self, dimension: str) -> str:
        return (
            f"{dimension}_key"
            if f"{dimension}_key" in self.lines.columns
            else f"{dimension}_id"
        )

    def _people(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return whichever of the potentially large customer and employee dimensions ``names`` require."""
        specs, dimensions = self._recipes(names), {}
        dependencies = {spec.needs for spec in specs.values()}
        if "customer" in dependencies:
            geo_attributes = columns.GEOGRAPHIC_ATTRIBUTES.intersection(specs)
            dimensions["customer"] = (
                self.lookups.located_customers
                if geo_attributes
                else self.lookups.customers
            )
        if "employee" in dependencies:
            dimensions["employee"] = self.lookups.employees
        return dimensions

    def _join_people(
        self,
        names: Sequence[str],
        skewed_like: DataFrame | None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Join customers and employees as needed. Hot keys are detected in ``skewed_like``; ``None`` means no skew."""
        df = self.lines
        spread_by = [name for name in names if name == "invoice_id"]
        for dim, dim_df in self._people(names).items():
            lookup_df = columns.prepare_dimension_for_join(dim_df, dim)
            on = self._link(dim)
            key = f"{dim}__{dim}_key"
            if skewed_like is None:
                df = df.join(lookup_df, F.col(on) == F.col(key), "left")
            else:
                partition_options = {
                    "spread_by": spread_by,
                    "tasks": tasks,
                    "together": F.month("sale_date"),
                }
                df = lookup(
                    df, lookup_df, on, key, profile=skewed_like, **partition_options
                )
        return df

    def _join_catalogue(self, df: DataFrame, specs: Iterable[ColumnSpec]) -> DataFrame:
        dependencies = {spec.needs for spec in specs}
        join_key = self._link("product")
        # A product id missing from the catalogue gets no price, even if it appears in the price history.
        if "product" in dependencies or (
            "price" in dependencies and join_key == "product_id"
        ):
            catalogue = broadcast_if_small(
                columns.prepare_dimension_for_join(self.lookups.products, "product")
            )
            df = df.join(
                catalogue, F.expr(f"{join_key} = product__product_key"), "left"
            )
            join_key = "product__product_key"
        if "price" in dependencies:
            df = join_prices(
                df.drop("unit_price"),
                self.lookups.prices,
                on=join_key,
                oldest_as_fallback=True,
            )
        return df

    def _aggregate(
        self, df: DataFrame, by: Sequence[str], aggs: Mapping[str, ColumnSpec]
    ) -> DataFrame:
        df = self._join_catalogue(df, [*self._recipes(by).values(), *aggs.values()])
        return df.groupBy(*self._columns(by)).agg(
            *[spec.expression().alias(name) for name, spec in aggs.items()]
        )


def _select_specs(
    names: Sequence[str], specs: Mapping[str, ColumnSpec]
) -> dict[str, ColumnSpec]:
    if unknown_names := [name for name in names if name not in specs]:
        raise ValueError(f"a sale has no {unknown_names}; choose from {list(specs)}")
    return {name: specs[name] for name in names}
