"""Presets for the four taxi-in models: unimpeded and impeded, for the movement area and ramp."""

from dataclasses import replace

from rampside import columns as c
from rampside.ml.baseline import Baseline
from rampside.ml.boosting import Boosting
from rampside.ml.encoding import FeatureSet
from rampside.ml.forest import Forest
from rampside.ml.lookup import LookupRegressor
from rampside.ml.model import ModelSpec, Regressor

# The taxi-time quantile used to approximate free-flow conditions.
FREE_FLOW_QUANTILE = 0.2

# Production hyperparameters of the three tree regressors.
QUANTILE_BOOSTING = Boosting(
    quantile=0.5,
    trees=1000,
    depth=3,
    min_split_rows=10,
    min_leaf_rows=2,
    feature_share="sqrt",
)
SQUARED_BOOSTING = Boosting(trees=500, depth=5, feature_share=0.3, l1=10.0)
RANDOM_FOREST = Forest(trees=1000, depth=20, min_leaf_rows=7, feature_share="sqrt")

TREE_REGRESSORS = ("quantile_boosting", "squared_boosting", "random_forest")
REGRESSORS = (*TREE_REGRESSORS, "lookup")

UNIMPEDED_FEATURES = FeatureSet(indicators=("terminal", "runway", "carrier"))
_IMPEDED_INDICATORS = ("runway", "stand", "terminal", "carrier", "class")
_ERROR_METRICS = ("mean_absolute_error", "mean_absolute_percentage_error", "rmse")

UNIMPEDED_RAMP = ModelSpec(
    name="unimpeded_ramp",
    table="unimpeded_ramp",
    target=c.RAMP_TAXI_TIME,
    features=UNIMPEDED_FEATURES,
    regressor=replace(QUANTILE_BOOSTING, quantile=FREE_FLOW_QUANTILE),
    baseline=Baseline((c.RUNWAY,), FREE_FLOW_QUANTILE),
    metrics=("tilted_loss", "fraction_less_than_actual"),
    must_be_known=("runway",),
    fallback_quantile=FREE_FLOW_QUANTILE,
    undelayed=c.UNDELAYED_RAMP,
)

UNIMPEDED_AMA = ModelSpec(
    name="unimpeded_ama",
    table="unimpeded_ama",
    target=c.AMA_TAXI_TIME,
    features=UNIMPEDED_FEATURES,
    regressor=SQUARED_BOOSTING,
    baseline=Baseline((c.RUNWAY,), FREE_FLOW_QUANTILE),
    metrics=(*_ERROR_METRICS, "fraction_less_than_actual"),
    must_be_known=("runway",),
    unimpeded_only=True,
    undelayed=c.UNDELAYED_AMA,
)

IMPEDED_RAMP = ModelSpec(
    name="impeded_ramp",
    table="impeded",
    target=c.RAMP_TAXI_TIME,
    features=FeatureSet(
        indicators=_IMPEDED_INDICATORS,
        means={"stand_mean_ramp": (c.RUNWAY, c.STAND)},
        numbers=("ama_gate_count", c.SURFACE_TOTAL, c.GATE_OCCUPIED),
    ),
    regressor=QUANTILE_BOOSTING,
    baseline=Baseline((c.RUNWAY,)),
    metrics=_ERROR_METRICS,
    must_be_known=("runway", "stand"),
)

IMPEDED_AMA = ModelSpec(
    name="impeded_ama",
    table="impeded",
    target=c.AMA_TAXI_TIME,
    features=FeatureSet(
        indicators=_IMPEDED_INDICATORS,
        means={"runway_mean_ama": (c.RUNWAY,), "stand_mean_ama": (c.RUNWAY, c.STAND)},
        numbers=(*c.TRAFFIC_COUNTS, c.GATE_OCCUPIED),
    ),
    regressor=RANDOM_FOREST,
    baseline=Baseline((c.RUNWAY,)),
    metrics=("mean_absolute_percentage_error", "rmse"),
    must_be_known=("runway", "stand"),
)

MODELS = {
    spec.name: spec
    for spec in (UNIMPEDED_RAMP, UNIMPEDED_AMA, IMPEDED_RAMP, IMPEDED_AMA)
}


def customize_spec(
    spec: ModelSpec, regressor: Regressor | str | None = None, trees: int | None = None
) -> ModelSpec:
    """Return a copy of `spec`, overriding the regressor (by instance or name) or tree count."""
    regressors_by_name: dict[str, Regressor] = {
        "quantile_boosting": replace(
            QUANTILE_BOOSTING, quantile=spec.fallback_quantile
        ),
        "squared_boosting": SQUARED_BOOSTING,
        "random_forest": RANDOM_FOREST,
        "lookup": LookupRegressor(spec.fallback_quantile),
    }
    if isinstance(regressor, str):
        if regressor not in regressors_by_name:
            raise ValueError(
                f"unknown regressor {regressor!r}; choose from {REGRESSORS}"
            )
        regressor = regressors_by_name[regressor]
    selected = regressor or spec.regressor
    return replace(
        spec,
        regressor=selected if trees is None else selected.with_trees(trees),
        features=None if isinstance(selected, LookupRegressor) else spec.features,
    )
