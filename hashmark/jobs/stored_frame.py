"""Jobs that persist the model frame once and build reports from the stored frame only."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.dataset import (
    STORED_FEATURES,
    STORED_FORM,
    STORED_FRAME,
    Dataset,
    StoredDataset,
)
from hashmark.models import evaluation
from hashmark.models.fitting import fit_models
from hashmark.models.scoring import FORECAST_BOARD_COLUMNS, forecast_games
from hashmark.models.specs import DEFAULT_TARGET, MODELS, ModelSpec, split_by_period
from hashmark.operators.summaries import describe_columns
from hashmark.outputs import Outputs
from hashmark.plans.features import LABELS, attach_play_form, filter_games_with_form
from hashmark.runtime import run_concurrently


def store_model_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the game features, the play form, and the model frame built from those two tables.

    Forecast board and evaluation jobs reuse the stored frame when given this output directory as their input.
    """
    data = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    steps = [
        lambda: outputs.write(STORED_FEATURES, data.features),
        lambda: outputs.write(STORED_FORM, data.play_form),
    ]
    return outputs.write(
        STORED_FRAME,
        filter_games_with_form(attach_play_form(*run_concurrently(spark, steps))),
    )


def report_from_frame(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Write the label summary, three cross-validation reports and the target week's forecast board from a stored frame.

    Returns the board with the model frame's row count and each model's mean metrics added to every row.
    """
    data = StoredDataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    games = data.model_games
    splits = split_by_period(target)

    def write_forecast_board() -> DataFrame:
        forecast_df = forecast_games(games, fit_models(games, splits), splits)
        return outputs.write(
            "report/board", forecast_df.select(*FORECAST_BOARD_COLUMNS)
        )

    def write_label_summary() -> DataFrame:
        return outputs.write(
            "report/label_summary", describe_columns(data.features, LABELS, "label")
        )

    def evaluate_model(
        spec: ModelSpec, predictions_df: DataFrame
    ) -> dict[str, float | None]:
        score_folds, metrics = evaluation.fold_scoring(spec)
        first_fold = outputs.write(
            f"report/{spec.name}_model_cv", score_folds(predictions_df)
        ).first()
        return {
            f"{spec.name}_{metric}": first_fold and first_fold[f"mean_{metric}"]
            for metric in metrics
        }

    def cross_validate_models() -> list[dict[str, float | None]]:
        predictions_by_spec = evaluation.cross_validate_together(games, MODELS, target)
        return run_concurrently(
            spark,
            [
                partial(evaluate_model, spec, df)
                for spec, df in predictions_by_spec.items()
            ],
        )

    board_df, _, cv_metrics = run_concurrently(
        spark, [write_forecast_board, write_label_summary, cross_validate_models]
    )
    metric_columns = (
        F.lit(value).cast("double").alias(name)
        for model_metrics in cv_metrics
        for name, value in model_metrics.items()
    )
    return board_df.select(
        "*", F.lit(games.count()).cast("long").alias("frame_rows"), *metric_columns
    )


def stored_frame_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Run ``store_model_frame`` and then ``report_from_frame``, writing both to the same directory."""
    output_path = Outputs(spark, output_dir).folder
    store_model_frame(spark, data_dir, output_path)
    return report_from_frame(spark, output_path, output_path, target)
