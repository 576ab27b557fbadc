"""The four incident classes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit

# Class names, indexed by class number.
CLASS_NAMES = ("fires", "robbery", "accident", "crime")
CLASS_NUMBERS = range(len(CLASS_NAMES))


def class_name(class_no: Column) -> Column:
    """Map a class number to its name. Null and unknown values default to the last class."""
    name = get(lit(list(CLASS_NAMES)), class_no)
    return coalesce(name, lit(CLASS_NAMES[-1]))


def is_valid_label(label: Column) -> Column:
    """Check whether a label is a valid class number. Returns false for null."""
    return label.isNotNull() & label.between(CLASS_NUMBERS[0], CLASS_NUMBERS[-1])
