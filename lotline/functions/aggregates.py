"""Aggregate expressions for standard deviation, correlation and model evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, lit, log, stddev_pop, try_divide, when

from lotline.functions.numeric import clip, zero_if_null

# Probabilities are clipped to [eps, 1 - eps] so that one confidently wrong prediction cannot make log loss infinite.
PROBABILITY_EPSILON = 1e-15


def deviation(value: Column | str) -> Column:
    """Compute the population standard deviation. A constant column gives exactly 0, with no floating-point error."""
    return when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)


def pearson(a: Column, b: Column) -> Column:
    """Compute Pearson correlation over non-null pairs; null for fewer than two pairs or a constant column."""
    a, b = when(b.isNotNull(), a), when(a.isNotNull(), b)
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(both_vary, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))


def mean_absolute_error(label: Column, prediction: Column) -> Column:
    """Compute the mean absolute error (MAE) between labels and predictions."""
    return avg(F.abs(label - prediction))


def correct_count(
    label: Column, prediction: Column, weight: Column | int = 1
) -> Column:
    """Count correct predictions, with ``weight`` samples per row. Null predictions count as incorrect."""
    return zero_if_null(F.sum(when(label == prediction, weight)))


def accuracy(label: Column, prediction: Column, weight: Column | int = 1) -> Column:
    """Compute the weighted fraction of correct predictions."""
    return try_divide(correct_count(label, prediction, weight), F.sum(lit(weight)))


def log_loss(true_class_prob: Column, weight: Column | int = 1) -> Column:
    """Compute multi-class log loss from the predicted probability of each sample's true class."""
    loss = -log(clip(true_class_prob, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))
    return try_divide(F.sum(loss * weight), F.sum(lit(weight)))
