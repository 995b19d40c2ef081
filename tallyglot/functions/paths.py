"""Parse corpus paths, which normally have the form ``<Language>/<Title> - <Author>.txt``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTHOR_SEPARATOR = " - "
ANONYMOUS_AUTHOR = "Unknown"
_FILENAME_SUFFIX_PATTERN = r"(?: \(([0-9]{1,2})\))?\.txt\z"


def unquote(uri_part: Column) -> Column:
    """Decode a percent-encoded URI path, treating ``+`` as a literal plus sign."""
    return F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))


def file_name(path: Column | str) -> Column:
    """Return the last component of ``path``."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the name of the file's parent directory."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def is_in_top_folder(relative_path: Column | str) -> Column:
    """Check whether the path has the form ``<folder>/<name>``, with exactly one slash."""
    return F.regexp_count(relative_path, F.lit("/")) == 1


def is_hidden(name: Column) -> Column:
    """Check whether the name starts with ``_`` or ``.``, marking a hidden or metadata file."""
    return name.startswith("_") | name.startswith(".")


def has_extension(name: Column, extension: str | None) -> Column:
    """Check whether the name ends in ``.<extension>`` (case-sensitive). ``None`` matches all."""
    return F.lit(True) if extension is None else name.endswith(f".{extension}")


def parse_book_filename(name: Column) -> list[Column]:
    """Parse ``title``, ``author`` and ``copy_no`` from a name like ``Title - Author (2).txt``."""
    stem = F.regexp_replace(name, _FILENAME_SUFFIX_PATTERN, "")
    has_author = stem.contains(AUTHOR_SEPARATOR)
    title_author_pattern = rf"(?s)\A(.*){AUTHOR_SEPARATOR}(.*)\z"
    title = F.when(
        has_author, F.regexp_extract(stem, title_author_pattern, 1)
    ).otherwise(stem)
    author = F.when(has_author, F.regexp_extract(stem, title_author_pattern, 2))
    copy_no = F.regexp_extract(name, _FILENAME_SUFFIX_PATTERN, 1).try_cast("int")
    return [
        title.alias("title"),
        F.nullif(author, F.lit(ANONYMOUS_AUTHOR)).alias("author"),
        F.coalesce(copy_no, F.lit(0)).alias("copy_no"),
    ]
