"""Model registry that stores versions of the four-effect model and tracks which one is live.

The registry record is a single small table, so it is replaced atomically. It holds the latest promotion decision and
its metrics, and references a version only after that version is fully written. Readers therefore always find one
complete live model, even if a job is interrupted. Earlier versions and records are retained.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from halfstar.functions.numeric import round_for_comparison, rmse
from halfstar.models.four_effects import FourEffectModel, fit_four_effects
from halfstar.operators.lookup import attach
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.operators.partitioning import repartition_by_size
from halfstar.sources.scratch import create_literal_table
from halfstar.sources.store import get_current_version_dir, read_table, write_table

RECORD_SCHEMA = (
    "model_version int, n_train bigint, n_covered bigint, n_scored bigint, rmse double, is_live boolean, "
    "trained_on string"
)


def _fingerprint(*tables: DataFrame) -> str:
    """Return a fingerprint of the tables' contents that is independent of row order."""
    stats = (
        table.selectExpr("count(*)", "sum(cast(xxhash64(*) AS decimal(20)))").first()
        for table in tables
    )
    return " ".join(f"{n_rows}:{checksum}" for n_rows, checksum in stats)


def _compare_models(
    live: FourEffectModel, new: FourEffectModel, ratings: DataFrame
) -> Row:
    """Return each model's coverage, its RMSE on the ratings both models cover, and whether the new model ``wins``."""
    for name, model in (("live", live), ("new", new)):
        ratings = model.predict(ratings).selectExpr(
            *ratings.columns, f"rating - raw_prediction AS {name}"
        )
    covered_by_both = isnotnull("live") & isnotnull("new")
    live_rmse, new_rmse = (
        rmse(when(covered_by_both, col(name))) for name in ("live", "new")
    )
    should_promote = coalesce(
        round_for_comparison(new_rmse) <= round_for_comparison(live_rmse), lit(False)
    )
    return ratings.agg(
        struct(count("live"), count_if(covered_by_both), live_rmse).alias("live"),
        struct(count("new"), count_if(covered_by_both), new_rmse).alias("new"),
        should_promote.alias("wins"),
    ).first()


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned models stored under one path. Supports concurrent readers and a single writer."""

    spark: SparkSession
    path: str

    def is_empty(self) -> bool:
        """Return True if no model has gone live yet."""
        return get_current_version_dir(self.spark, f"{self.path}/record") is None

    def record(self) -> DataFrame:
        """Return the versions in the latest promotion decision as ``RECORD_SCHEMA`` rows. Exactly one ``is_live``."""
        return read_table(self.spark, f"{self.path}/record", RECORD_SCHEMA)

    def live_version(self) -> int:
        """Return the version number of the model that serves requests."""
        return self.record().where("is_live").first().model_version

    def model(self, version: int | None = None) -> FourEffectModel:
        """Load a model version, defaulting to the live one."""
        return FourEffectModel.load(
            self.spark, f"{self.path}/versions/{version or self.live_version()}"
        )

    def _switch(self, *rows: tuple) -> DataFrame:
        return write_table(
            create_literal_table(self.spark, rows, RECORD_SCHEMA).coalesce(1),
            f"{self.path}/record",
        )

    def start(self, model: FourEffectModel) -> None:
        """Save a model as version 1 and make it live."""
        if not self.is_empty():
            raise FileExistsError(f"{self.path} already has a live model")
        model.save(f"{self.path}/versions/1")
        self._switch((1, model.n_ratings, None, None, None, True, None))

    def challenge(
        self, ratings: DataFrame, catalogue: DataFrame, validation: DataFrame
    ) -> DataFrame:
        """Fit and save the next version, promote it if it is no worse than the live one, and return the record.

        ``ratings`` must include every user-movie pair the live model was trained on. Both models are evaluated on the
        validation pairs absent from ``ratings``. If the latest version was trained on identical data, the existing
        record is returned unchanged.
        """
        versions = self.record().orderBy("model_version").collect()
        fingerprint = _fingerprint(ratings, catalogue)
        if versions[-1].trained_on == fingerprint:
            return self.record()
        live = next(row for row in versions if row.is_live)
        next_version = versions[-1].model_version + 1
        fit_four_effects(ratings, catalogue).save(
            f"{self.path}/versions/{next_version}"
        )

        challenger = self.model(next_version)
        join_keys = ["user_id", "movie_id"]
        n_rows = challenger.n_ratings + validation.count()
        validation_pairs, train_pairs = (
            repartition_by_size(df.select(join_keys), *join_keys, n_rows=n_rows)
            for df in (validation, ratings)
        )
        unseen_pairs = validation_pairs.distinct().join(
            train_pairs, join_keys, "left_anti"
        )
        holdout = attach(
            validation.select(*join_keys, "rating"),
            checkpoint_and_measure(unseen_pairs),
            join_keys,
            "left_semi",
        )
        metrics = _compare_models(self.model(live.model_version), challenger, holdout)
        return self._switch(
            (
                live.model_version,
                live.n_train,
                *metrics.live,
                not metrics.wins,
                live.trained_on,
            ),
            (
                next_version,
                challenger.n_ratings,
                *metrics.new,
                metrics.wins,
                fingerprint,
            ),
        )

    def put_live(self, version: int) -> DataFrame:
        """Make the given version live, for example to roll back a bad promotion, and return the record.

        The record keeps the latest version and its metrics, so retraining on the same data does not undo the override
        and version numbering continues from it. A version that was not in the latest decision gets null metrics.
        """
        rows = {row.model_version: row.asDict() for row in self.record().collect()}
        latest = max(rows)
        if not 1 <= version <= latest:
            raise ValueError(
                f"{self.path} has the versions 1 to {latest}, not {version}"
            )
        if version not in rows:
            null_row = dict.fromkeys(rows[latest])
            rows[version] = null_row | {
                "model_version": version,
                "n_train": self.model(version).n_ratings,
            }
        updated_rows = (
            rows[number] | {"is_live": number == version}
            for number in sorted({version, latest})
        )
        return self._switch(*(tuple(row.values()) for row in updated_rows))
