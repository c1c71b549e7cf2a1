"""Label encoding: class = 6 * mask state + 3 * gender + age band."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

N_CLASSES = 18
UNLABELLED = -1

# Each person has five photos with the mask worn correctly (classes 0..5) and one per other state.
CLASS_WEIGHTS = (1.0,) * 6 + (5.0,) * 12

# Age is binned differently for each use. A threshold is the inclusive lower bound of the next band.
LABEL_AGE_THRESHOLDS = (26, 58)
REPORT_AGE_THRESHOLDS = (30, 60)
STRATUM_AGE_BIN_YEARS = 30
MINORITY_AGE_THRESHOLD = 60


class LabelAttribute(NamedTuple):
    """One attribute of the mixed-radix class label, with its place value and cardinality."""

    name: str
    weight: int
    n_values: int

    def of(self, class_label: Column) -> Column:
        """Decode this attribute's value from a class label."""
        return (F.floor(class_label / self.weight) % self.n_values).cast("int")


MASK = LabelAttribute("mask", 6, 3)
GENDER = LabelAttribute("gender", 3, 2)
AGE = LabelAttribute("age", 1, 3)
ATTRIBUTES = (MASK, GENDER, AGE)


def encode_label(mask: Column, gender: Column, band: Column) -> Column:
    """Encode a mask state, gender and age band as a class label."""
    return MASK.weight * mask + GENDER.weight * gender + AGE.weight * band


def mask_state(file_name: Column) -> Column:
    """Parse the mask state from a file name: 0 if worn, 1 if worn incorrectly, 2 if absent."""
    return (
        F.when(file_name.startswith("normal"), 2)
        .when(file_name.startswith("incorrect"), 1)
        .otherwise(0)
    )


def gender_code(gender: Column, strict: bool = False) -> Column:
    """Encode 'male' as 0 and 'female' as 1. Other values are null if ``strict``, otherwise 1."""
    male_case = F.when(gender == "male", 0)
    return male_case.when(gender == "female", 1) if strict else male_case.otherwise(1)


def age_band(age: Column, thresholds: Sequence[int] = LABEL_AGE_THRESHOLDS) -> Column:
    """Return the age band index: the number of thresholds less than or equal to ``age``."""
    return sum(((age >= threshold).cast("int") for threshold in thresholds), F.lit(0))


def stratification_key(
    gender: Column, age: Column, bin_years: int = STRATUM_AGE_BIN_YEARS
) -> Column:
    """Return the stratum for a stratified split, or null if gender or age is unknown."""
    stratum = GENDER.weight * gender_code(gender, strict=True) + F.floor(
        age / bin_years
    )
    return F.when(age >= 0, stratum.cast("int"))


def is_valid_label(label: Column, n_classes: int = N_CLASSES) -> Column:
    """Check whether a label is a valid class index. Returns null for a null label."""
    return label.between(0, n_classes - 1)


def label_or_unlabelled(label: Column, n_classes: int = N_CLASSES) -> Column:
    """Return the label if it is a valid class index, otherwise -1."""
    return F.when(is_valid_label(label, n_classes), label).otherwise(UNLABELLED)
