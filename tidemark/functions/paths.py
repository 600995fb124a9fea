"""Path parts of dataset files: DATASET/SPLIT/KIND/FILE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_EXTENSIONS = [".png", ".jpg", ".jpeg", ".tif"]


def dataset_of(path: Column) -> Column:
    return F.split_part(path, F.lit("/"), F.lit(1))


def split_of(path: Column) -> Column:
    return F.split_part(path, F.lit("/"), F.lit(2))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension(path: Column) -> Column:
    """Text from the last '.' of the file name, lower-cased; '' when there is none."""
    return F.lower(F.regexp_extract(file_name(path), r"(\.[^.]*)$", 1))


def stem(path: Column) -> Column:
    """File name without its extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def is_image(path: Column) -> Column:
    return extension(path).isin(IMAGE_EXTENSIONS)
