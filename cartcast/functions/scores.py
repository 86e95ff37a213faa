"""Classification metrics. Functions without arguments read the confusion matrix columns tp, fp, fn and tn."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def purchase_metrics(
    tp: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from the true positive, predicted and actual purchase counts."""
    return {
        "buy_precision": safe_divide(tp, n_predicted),
        "buy_recall": safe_divide(tp, n_actual),
        "buy_f1": safe_divide(2 * tp, n_predicted + n_actual),
    }


def _confusion_columns() -> list[Column]:
    return [F.col(name) for name in ("tp", "fp", "fn", "tn")]


def _weight_by_support(positive_score: Column, negative_score: Column) -> Column:
    tp, fp, fn, tn = _confusion_columns()
    return safe_divide(
        positive_score * (tp + fn) + negative_score * (tn + fp), example_count()
    )


def example_count() -> Column:
    """Return the number of evaluated examples."""
    return sum(_confusion_columns())


def positive_class_scores() -> dict[str, Column]:
    """Return precision, recall and F1 for the positive (purchase) class."""
    tp, fp, fn, _ = _confusion_columns()
    return purchase_metrics(tp, tp + fp, tp + fn)


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    tp, _, _, tn = _confusion_columns()
    return safe_divide(tp + tn, example_count())


def weighted_precision() -> Column:
    """Return the support-weighted average of per-class precision."""
    tp, fp, fn, tn = _confusion_columns()
    return _weight_by_support(safe_divide(tp, tp + fp), safe_divide(tn, tn + fn))


def weighted_recall() -> Column:
    """Return the support-weighted average of per-class recall, which simplifies to accuracy."""
    return accuracy()


def weighted_f1() -> Column:
    """Return the support-weighted average of per-class F1."""
    tp, fp, fn, tn = _confusion_columns()
    return _weight_by_support(
        safe_divide(2 * tp, 2 * tp + fp + fn), safe_divide(2 * tn, 2 * tn + fp + fn)
    )


def never_buy_f1() -> Column:
    """Return the weighted F1 of an all-negative baseline, which is high whenever purchases are rare."""
    _, fp, _, tn = _confusion_columns()
    return _weight_by_support(
        F.lit(0.0), safe_divide(2 * (tn + fp), tn + fp + example_count())
    )


def weighted_scores() -> dict[str, Column]:
    """Return the metrics computed over both classes, keyed by name."""
    return {
        "examples": example_count(),
        "accuracy": accuracy(),
        "weighted_precision": weighted_precision(),
        "weighted_recall": weighted_recall(),
        "weighted_f1": weighted_f1(),
        "never_buy_f1": never_buy_f1(),
    }
