"""Classification metrics and error costs from the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``.

Defects are the positive class. Ratios with a zero denominator evaluate to 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultloom.settings import DEFAULT_COSTS, LABEL, ErrorCosts


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Build aggregates for the confusion matrix of ``is_flagged`` against the label."""
    is_defect = F.col(LABEL) == 1
    return [
        F.count_if(~is_flagged & ~is_defect).alias("tn"),
        F.count_if(is_flagged & ~is_defect).alias("fp"),
        F.count_if(~is_flagged & is_defect).alias("fn"),
        F.count_if(is_flagged & is_defect).alias("tp"),
    ]


def quality(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, Column]:
    """Compute ``precision``, ``recall`` and ``f1`` from the given count columns."""
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }


def class_report() -> Column:
    """Build an array of per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    neg_metrics = quality("tn", "fn", "fp")
    pos_metrics = quality()
    num_neg = F.col("tn") + F.col("fp")
    num_pos = F.col("tp") + F.col("fn")
    total = num_neg + num_pos
    null_metric = F.lit(None).cast("double")
    accuracy = {
        "precision": null_metric,
        "recall": null_metric,
        "f1": ratio(F.expr("tn + tp"), total),
    }
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in neg_metrics}
    weighted = {
        name: ratio(neg_metrics[name] * num_neg + pos_metrics[name] * num_pos, total)
        for name in neg_metrics
    }

    def build_row(label: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        return F.struct(
            F.lit(label).alias("label"), *metric_cols, support.alias("support")
        )

    return F.array(
        build_row("0", neg_metrics, num_neg),
        build_row("1", pos_metrics, num_pos),
        build_row("accuracy", accuracy, total),
        build_row("macro avg", macro, total),
        build_row("weighted avg", weighted, total),
    )


def matthews_correlation() -> Column:
    """Compute the Matthews correlation coefficient, using decimals to avoid overflow on billions of rows."""
    tn, fp, fn, tp = (
        F.col(name).cast("decimal(18,0)") for name in ("tn", "fp", "fn", "tp")
    )
    marginal_product = ((tp + fp) * (tp + fn)).cast("double") * (
        (tn + fp) * (tn + fn)
    ).cast("double")
    return ratio((tp * tn - fp * fn).cast("double"), F.sqrt(marginal_product))


def error_costs(costs: ErrorCosts = DEFAULT_COSTS) -> dict[str, Column]:
    """Compute the misclassification costs ``fp_cost``, ``fn_cost`` and ``total_cost``."""
    fp_cost = F.col("fp") * costs.false_alarm
    fn_cost = F.col("fn") * costs.missed_defect
    return {"fp_cost": fp_cost, "fn_cost": fn_cost, "total_cost": fp_cost + fn_cost}


def business_value(costs: ErrorCosts = DEFAULT_COSTS) -> dict[str, Column]:
    """Compute caught and missed defects, error costs, and savings over a no-inspection baseline."""
    defects = F.col("tp") + F.col("fn")
    cost_cols = error_costs(costs)
    baseline_cost = defects * costs.missed_defect
    savings = baseline_cost - cost_cols["total_cost"]
    return {
        "defects": defects,
        "caught": F.col("tp"),
        "missed": F.col("fn"),
        "caught_pct": ratio(100.0 * F.col("tp"), defects),
        "false_alarms": F.col("fp"),
        **cost_cols,
        "cost_without_model": baseline_cost,
        "savings": savings,
        "savings_pct": ratio(100.0 * savings, baseline_cost),
    }
