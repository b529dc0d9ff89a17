"""Classify properties with a missing type as apartments, houses or commercial premises.

Each feature is discretised into a few fixed bins, so training rows aggregate into counts per bin
combination and label. The decision tree is fitted on these weighted rows, so its cost does not grow
with the data and its result does not depend on input partitioning.
"""

import logging

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.functions.literals import is_one_of, quoted
from deedlake.functions.parsing import whole_number
from deedlake.operators.joins import lookup_join
from deedlake.operators.sales import POSTAL_CODES, with_amounts, with_sale_date
from deedlake.sources.scratch import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

PROPERTY_TYPES = ("Appartement", "Maison", "Local commercial")

_PROPERTY_TYPES_SQL = f"array({', '.join(map(quoted, PROPERTY_TYPES))})"
# Feature name -> (SQL expression scaled to a bin width of 1, maximum bin index).
_FEATURES = {
    "area": ("ln(area) * 6", 40),
    "rooms": ("rooms", 10),
    "area per room": ("ln(try_divide(area, rooms)) * 4", 20),
    "price per m2": ("ln(prix_m2) * 2", 22),
    "houses in the postal code": ("house_share * 10", 10),
}
# Pseudocount per property type, for additive smoothing of each postal code's share of houses.
_PRIOR_LINES = 3
_TRAINING_TASKS = 4


def _bin_features() -> Column:
    """Return each feature's bin index. Nulls map to -1, so the tree can split on them."""
    bin_exprs = (
        f"IF({expr} IS NULL, -1, floor(least(greatest({expr}, 0), {max_bin})))"
        for expr, max_bin in _FEATURES.values()
    )
    return F.expr(f"CAST(array({', '.join(bin_exprs)}) AS array<double>)")


def _fit_decision_tree(training: DataFrame) -> DecisionTreeClassificationModel:
    bin_counts = checkpoint(
        training.groupBy("classes", "label")
        .count()
        .repartition(_TRAINING_TASKS, "classes")
        .sortWithinPartitions("classes", "label")
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(PROPERTY_TYPES)}}
    classifier = DecisionTreeClassifier(
        weightCol="count",
        maxDepth=7,
        maxBins=64,
        minWeightFractionPerNode=0.001,
        seed=1,
    )
    vectors = bin_counts.withColumn("features", array_to_vector("classes"))
    return classifier.fit(vectors.withMetadata("label", label_metadata))


def infer_types(lines: DataFrame, test_year: int) -> DataFrame:
    """Predict the property type of unlabelled lines, and of labelled lines from ``test_year`` on.

    Earlier labelled lines form the training set. Accuracy on the held-out lines is logged.
    """
    dataset, input_metrics = checkpoint_with_metrics(
        with_sale_date(with_amounts(lines).filter("area > 0"))
        .filter(
            f"type_local IS NULL OR ({is_one_of('type_local', PROPERTY_TYPES)} AND annee > 0)"
        )
        .withColumn("rooms", whole_number("nombre_pieces_principales"))
        .selectExpr(
            *("line_id", "type_local", "code_postal", "area", "rooms", "prix_m2"),
            f"IF(annee < {test_year}, array_position({_PROPERTY_TYPES_SQL}, type_local) - 1D, NULL) AS label",
        ),
        n_training="count(label)",
    )
    if not input_metrics["n_training"]:
        return dataset.selectExpr(
            "line_id", "type_local", "'' AS predicted_type"
        ).limit(0)

    smoothed_count = f"count_if(type_local = 'Maison') + {_PRIOR_LINES}"
    house_shares = checkpoint(
        dataset.filter("label IS NOT NULL")
        .groupBy("code_postal")
        .agg(
            F.expr(
                f"({smoothed_count}) / (count(*) + {_PRIOR_LINES * len(PROPERTY_TYPES)}) house_share"
            )
        )
    )
    enriched = lookup_join(
        dataset, house_shares, ["code_postal"], "left", lookup_rows=POSTAL_CODES + 1
    )
    binned = enriched.withColumn("classes", _bin_features())
    model = _fit_decision_tree(binned.filter("label IS NOT NULL"))

    inference_data = binned.filter("label IS NULL").withColumn(
        "features", array_to_vector("classes")
    )
    predictions, test_metrics = checkpoint_with_metrics(
        model.transform(inference_data).selectExpr(
            "line_id",
            "type_local",
            f"{_PROPERTY_TYPES_SQL}[int(prediction)] AS predicted_type",
        ),
        n_typed="count(type_local)",
        accuracy="avg(double(predicted_type = type_local))",
    )
    log.info(
        "Property type accuracy on %(n_typed)d held-out lines: %(accuracy)s.",
        test_metrics,
    )
    return predictions
