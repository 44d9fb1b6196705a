"""Predict load durations with a regression model fitted to the run history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.audit.reports import duration_seconds, get_successful_table_loads
from lakesmelt.operators.skew import lookup
from lakesmelt.scratch import Counted, materialized

_LOAD_TYPE_COLUMNS = ["load_stage_name", "operation_type"]

# A load type deviates from the global fit only if it has at least this many loads, and only to
# the extent that its estimated correction exceeds this many standard errors.
_MIN_LOADS = 30
_STANDARD_ERRORS = 3

# Keeps predictions finite for extreme row counts.
_MAX_LOG_SECONDS = 100


def get_load_durations(history_df: DataFrame) -> DataFrame:
    """Return successful silver and gold loads with a valid row count and duration (`seconds`)."""
    durations_df = get_successful_table_loads(history_df).withColumn(
        "seconds", duration_seconds()
    )
    return durations_df.filter("records_total >= 0 AND seconds IS NOT NULL")


@dataclass(frozen=True)
class DurationModel:
    """Least-squares regression of log seconds on log rows, with `corrections` per load type."""

    intercept: float
    slope: float
    corrections: Counted

    @classmethod
    def fit(cls, loads_df: DataFrame) -> DurationModel:
        """Fit the regression and corrections to `get_load_durations` output using aggregations."""
        log_rows = F.log1p("records_total")
        log_seconds = F.log1p("seconds")
        global_slope = F.zeroifnull(F.regr_slope(log_seconds, log_rows))
        intercept, slope, residual_var = loads_df.select(
            F.zeroifnull(F.avg(log_seconds) - global_slope * F.avg(log_rows)),
            global_slope,
            F.zeroifnull(
                F.var_pop(log_seconds)
                - global_slope * F.covar_pop(log_seconds, log_rows)
            ),
        ).first()

        def apply_shrinkage(estimate: Column, weight: Column) -> Column:
            """Shrink the estimate towards zero according to its sampling variance."""
            shrinkage = F.try_divide(
                F.lit(_STANDARD_ERRORS**2 * residual_var), weight * estimate**2
            )
            return F.zeroifnull(estimate * F.greatest(F.lit(0), 1 - shrinkage))

        residual = log_seconds - (intercept + slope * log_rows)
        correction = F.struct(
            apply_shrinkage(F.avg(residual), F.count("*")).alias("shift"),
            apply_shrinkage(
                F.regr_slope(residual, log_rows), F.regr_sxx(residual, log_rows)
            ).alias("tilt"),
            F.min(log_rows).alias("least_size"),
            F.avg(log_rows).alias("mean_size"),
            F.max(log_rows).alias("greatest_size"),
        )
        valid_correction = F.when(F.count("*") >= _MIN_LOADS, correction).alias(
            "_correction"
        )
        return cls(
            intercept,
            slope,
            materialized(loads_df.groupBy(*_LOAD_TYPE_COLUMNS).agg(valid_correction)),
        )

    def predict(self, loads_df: DataFrame) -> DataFrame:
        """Add `predicted_seconds`. Unseen load types fall back to the global fit."""
        log_rows = F.log1p("records_total")
        params = F.col("_correction")
        clamped_log_rows = _clamp(
            log_rows, params["least_size"], params["greatest_size"]
        )
        correction = F.zeroifnull(
            params["shift"] + params["tilt"] * (clamped_log_rows - params["mean_size"])
        )
        log_seconds = self.intercept + self.slope * log_rows + correction
        predicted = F.expm1(_clamp(log_seconds, F.lit(0), F.lit(_MAX_LOG_SECONDS)))
        corrections_df, count = self.corrections
        joined_df = lookup(
            loads_df,
            corrections_df,
            _LOAD_TYPE_COLUMNS,
            nulls_match=True,
            entry_count=count,
        )
        return joined_df.withColumn("predicted_seconds", predicted).drop("_correction")


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    return F.least(F.greatest(value, lower), upper)
