"""Image URLs and local image file names of deals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File suffixes that make a URL segment an image name as it stands (lower case).
IMAGE_SUFFIXES = [".jpg", ".jpeg", ".png"]


def image_url(base: str, small: Column, hero: Column) -> Column:
    """Base URL + small image, else + hero image; NULL when both are empty."""
    pick = F.coalesce(F.nullif(small, F.lit("")), F.nullif(hero, F.lit("")))
    return F.when(pick.isNotNull(), F.concat(F.lit(base), pick))


def image_file_name(url: Column) -> Column:
    """Last URL segment; without an image suffix it is cut at a backslash, then at '?'."""
    name = F.substring_index(url, "/", -1)
    cut = F.substring_index(name, "\\", 1)
    cut_q = F.substring_index(cut, "?", 1)
    return F.when(_is_image(name), name) \
        .when(_is_image(cut), cut) \
        .otherwise(cut_q)


def _is_image(name: Column) -> Column:
    ends = [F.endswith(name, F.lit(suffix)) for suffix in IMAGE_SUFFIXES]
    return ends[0] | ends[1] | ends[2]


def image_path(url: Column, source: str, run_date: str) -> Column:
    """'images/<source>/<run_date>/' + the file name; NULL without an image."""
    return F.when(url.isNotNull(),
                  F.concat(F.lit(f"images/{source}/{run_date}/"), image_file_name(url)))


def image_path_named(url: Column, folder: str, name: Column) -> Column:
    """Folder + a given name + the first '.jpg' or '.png' in the URL ('.jpg' if none)."""
    ext = F.coalesce(F.nullif(F.regexp_extract(url, r"(\.jpg|\.png)", 1), F.lit("")), F.lit(".jpg"))
    return F.when(url.isNotNull(), F.concat(F.lit(folder), name, ext))
