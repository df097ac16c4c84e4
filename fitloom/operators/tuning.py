"""Random hyperparameter search with cross-validation (Bergstra and Bengio, 2012).

Folds are preprocessed once and shared by all candidates of all models, which are fitted concurrently.
MLlib's CrossValidator would preprocess them again for each candidate, and supports neither
chronological folds nor steps that apply to training rows only.
"""

import itertools
import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.randomness import SEED
from fitloom.operators.cleaning import union_with_source
from fitloom.operators.encoding import Encoder
from fitloom.operators.folds import Fold, Preprocessing, PreparedFold, prepare_folds
from fitloom.operators.learners import BINARY_CLASSES, FittedModel
from fitloom.operators.metrics import (
    confusion_counts,
    multiclass_metrics,
    regression_metrics,
    threshold_metrics,
)
from fitloom.runtime import (
    concurrent_map,
    max_concurrent_fits,
    materialise,
    create_small_dataframe,
)

NUM_TOP_FEATURES = 20
# For each nested hyperparameter, selects the value whose fitted model can be pruned to match all the other values.
NESTED_PARAM_SELECTORS = {"trees": max, "max_depth": max, "min_split": min}


@dataclass(frozen=True)
class Goal:
    """The objective metric that a search maximises on scored validation rows.

    `classes` lists labels that models must know even if absent from the training data; None means regression.
    """

    measure: Callable[[DataFrame], float]
    classes: Sequence | None = ()

    def over(self, classes: Iterable) -> "Goal":
        """Return a copy of this goal with the given classes."""
        return replace(self, classes=tuple(classes))


BINARY_F1 = Goal(
    lambda scored_df: threshold_metrics(scored_df).first().f1, classes=BINARY_CLASSES
)
WEIGHTED_F1 = Goal(
    lambda scored_df: multiclass_metrics(confusion_counts(scored_df))
    .first()
    .f1_weighted
)
MACRO_F1 = Goal(
    lambda scored_df: multiclass_metrics(confusion_counts(scored_df)).first().f1_macro
)
NEG_MAE = Goal(
    lambda scored_df: -regression_metrics(scored_df).first().mae, classes=None
)


@dataclass(frozen=True)
class Search:
    """A learner, its hyperparameter grid, and the number of candidates to sample.

    Candidates that differ only in `nested` hyperparameters share one fit, which is pruned to each with `reduced`.
    With a `trial_divisor`, candidates are compared using ensembles with that many times fewer trees, and a learning
    rate raised to compensate. The best candidate is always refitted at full size with its original hyperparameters.
    """

    learner: Callable[..., FittedModel]
    grid: Mapping[str, Sequence] = field(default_factory=dict)
    draws: int = 1
    oversample: bool = False
    nested: Sequence[str] = ()
    trial_divisor: int = 1

    @classmethod
    def fixed(cls, learner: Callable[..., FittedModel], **params) -> "Search":
        """Create a search with a single candidate, which needs no validation."""
        return cls(learner, {name: [value] for name, value in params.items()})

    def narrowed(self, draws: int | None = None, **grid: Sequence) -> "Search":
        """Return a copy of this search with the given grid entries or number of draws overridden."""
        return replace(self, grid={**self.grid, **grid}, draws=draws or self.draws)

    def settings(self, seed: int = SEED) -> list[dict]:
        """Sample distinct candidates deterministically, or return the full grid in order if it fits in `draws`."""
        candidates = [
            dict(zip(self.grid, values))
            for values in itertools.product(*self.grid.values())
        ]
        if len(candidates) <= self.draws:
            return candidates
        return random.Random(seed).sample(candidates, self.draws)

    def trials(self) -> list[dict]:
        """Return the candidates from `settings`, scaled down by `trial_divisor` for validation."""

        def scale_down(params: dict) -> dict:
            rate_override = (
                {"rate": 1 - (1 - params["rate"]) ** self.trial_divisor}
                if "rate" in params
                else {}
            )
            return (
                params
                | rate_override
                | {"trees": math.ceil(params["trees"] / self.trial_divisor)}
            )

        return (
            self.settings()
            if self.trial_divisor == 1
            else list(map(scale_down, self.settings()))
        )

    def families(self) -> list[dict[int, dict]]:
        """Group the `trials` that can share a fit, keyed by trial index within each group."""
        groups = {}
        for trial_idx, trial in enumerate(self.trials()):
            group_key = tuple(
                value for name, value in trial.items() if name not in self.nested
            )
            groups.setdefault(group_key, {})[trial_idx] = trial
        return list(groups.values())

    def fit(self, fold: PreparedFold, params: Mapping) -> FittedModel:
        """Fit the learner on a fold's training rows with the given hyperparameters."""
        return self.learner(fold.training[self.oversample], **params)

    def fit_family(
        self, fold: PreparedFold, trials: Sequence[Mapping]
    ) -> list[FittedModel]:
        """Fit once for a group from `families` and derive a model for each of its trials."""
        nested_params = {
            name: NESTED_PARAM_SELECTORS[name](trial[name] for trial in trials)
            for name in self.nested
            if name in self.grid
        }
        model = self.fit(fold, {**trials[0], **nested_params})
        return [
            (
                model.reduced(**{name: trial[name] for name in nested_params})
                if nested_params
                else model
            )
            for trial in trials
        ]


@dataclass(frozen=True)
class TuningResult:
    """The result of a search: `scores[candidate][fold]`, and the best candidate refitted on all rows.

    The score is None for a fold with no training or validation rows.
    """

    search: Search
    scores: Sequence[Sequence[float | None]]
    best: int
    encoder: Encoder
    model: FittedModel

    @property
    def setting(self) -> dict:
        """The hyperparameters with the highest mean score; ties go to the first candidate."""
        return self.search.settings()[self.best]

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Add the model's output columns to the examples."""
        return self.model.score(self.encoder.encode(examples_df)).drop("features")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance and 1-based rank."""
        sorted_importances = sorted(
            zip(self.encoder.names, self.model.importances()),
            key=lambda pair: (-pair[1], pair[0]),
        )
        rows = [
            (*pair, rank, rank <= NUM_TOP_FEATURES)
            for rank, pair in enumerate(sorted_importances, start=1)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "feature string, importance double, rank int, in_top_20 boolean",
        ).coalesce(1)


def mean_cv_score(fold_scores: Sequence[float | None]) -> float:
    """Return the mean over the folds that have a score, or 0 if none do."""
    return fmean([score for score in fold_scores if score is not None] or [0.0])


def tune(
    examples_df: DataFrame,
    searches: Mapping[str, Search],
    goal: Goal,
    folds: Sequence[Fold] = (),
    preprocessing: Preprocessing = Preprocessing.FILL,
) -> dict[str, TuningResult]:
    """Run the named searches on the training examples and refit each best candidate on the full training set.

    `examples_df` needs `key`, `label`, `inputs` and any columns the folds reference. It is read
    several times, so it should be materialised. Without folds, the first candidate is fitted.
    """
    spark = examples_df.sparkSession
    oversample_flags = {search.oversample for search in searches.values()}
    *cv_folds, refit_fold = prepare_folds(
        examples_df,
        [*folds, Fold(F.lit(True))],
        preprocessing,
        goal.classes,
        oversample_flags,
    )
    if refit_fold is None:
        raise InputError(
            "A model needs at least two training rows with feature values."
        )
    parallelism = max_concurrent_fits(examples_df, refit_fold.partitions)
    scores = {
        name: [[None] * len(folds) for _ in search.settings()]
        for name, search in searches.items()
    }

    def evaluate_trial_group(task: tuple[str, dict[int, dict], int]) -> None:
        name, trial_group, fold_idx = task
        for trial_idx, model in zip(
            trial_group,
            searches[name].fit_family(cv_folds[fold_idx], list(trial_group.values())),
        ):
            scores[name][trial_idx][fold_idx] = goal.measure(
                model.score(cv_folds[fold_idx].validation)
            )

    trial_groups = [
        (name, group)
        for name in searches
        if len(scores[name]) > 1
        for group in searches[name].families()
    ]
    valid_fold_indices = [
        fold_idx for fold_idx, fold in enumerate(cv_folds) if fold is not None
    ]
    # Order tasks by fold so that concurrent fits can share their binned rows.
    concurrent_map(
        spark,
        evaluate_trial_group,
        [
            (*group, fold_idx)
            for fold_idx in valid_fold_indices
            for group in trial_groups
        ],
        parallelism,
    )

    def refit_best(name: str) -> TuningResult:
        search = searches[name]
        mean_scores = list(map(mean_cv_score, scores[name]))
        best_idx = mean_scores.index(max(mean_scores))
        return TuningResult(
            search,
            scores[name],
            best_idx,
            refit_fold.encoder,
            search.fit(refit_fold, search.settings()[best_idx]),
        )

    return dict(zip(searches, concurrent_map(spark, refit_best, searches, parallelism)))


def score_models_long(
    models: Mapping[str, TuningResult],
    examples_df: DataFrame,
    output_cols: Sequence[str],
) -> DataFrame:
    """Return one materialised row per `model` and example, with the key, label and selected output columns."""

    def score_model(name: str) -> DataFrame:
        return materialise(
            models[name].score(examples_df).select("key", "label", *output_cols)
        )

    return union_with_source(
        dict(
            zip(models, concurrent_map(examples_df.sparkSession, score_model, models))
        ),
        "model",
    )


def score_models_wide(
    models: Mapping[str, TuningResult], examples_df: DataFrame, output_col: str
) -> DataFrame:
    """Add each model's `output_col` as a column named after the model. All models must come from one `tune` call."""
    df = next(iter(models.values())).encoder.encode(examples_df)
    for name, result in models.items():
        df = result.model.score(df).select(*df.columns, F.col(output_col).alias(name))
    return df.drop("features")


def build_search_report(models: Mapping[str, TuningResult]) -> dict[str, Mapping]:
    """Return each model's best hyperparameters and search grid as sections for `ReportWriter.settings`."""
    sections = {}
    for name, result in models.items():
        sections[name] = result.setting
        search_budget = {
            "draws": len(result.scores),
            "trial_divisor": result.search.trial_divisor,
        }
        sections[f"{name}: grid"] = {**search_budget, **result.search.grid}
    return sections
