"""Parsers for the seven text formats, implemented as column expressions.

No format has a header or quoting. Whitespace, meaning any character up to U+0020, may pad the line and every
number, and extra fields are ignored at each level. Ids and counts are 64-bit integers, so ``007`` parses as 7.
Ratings and scores are finite numbers of any magnitude.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.columns import IDS_NOT_NULL, IS_VALID_RATING
from reelkin.functions.numbers import is_finite

OnMalformed = Literal["fail", "skip"]

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_PADDING_PATTERN = r"[\x00-\x20]*+"
_NON_TAB_PADDING_PATTERN = r"[\x00-\x08\x0A-\x20]*+"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


@dataclass(frozen=True)
class LineFormat:
    """A text format's layout description, field extractor and SQL validation predicate."""

    form: str
    fields: Callable[[Column], dict[str, Column]]
    valid_if: str


def trim_whitespace(line: Column) -> Column:
    """Strip leading and trailing whitespace from the line."""
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _split(text: Column, separator: str, template: str) -> Column:
    """Split ``text`` into fields if its prefix matches ``template``; otherwise return null.

    ``template`` is a regex with ``<int>`` and ``<number>`` placeholders for padded numbers. It must validate
    the numbers, because a cast alone would also accept values like ``NaN`` or ``3f``.
    """
    pad = _NON_TAB_PADDING_PATTERN if separator == "\t" else _PADDING_PATTERN
    pattern = template.replace("<int>", f"{pad}{_INTEGER_PATTERN}{pad}").replace(
        "<number>", f"{pad}{_NUMBER_PATTERN}{pad}"
    )
    return F.when(
        text.rlike(rf"\A{_PADDING_PATTERN}{pattern}"),
        F.split(F.ltrim(text, F.lit(_TRIM_CHARS)), separator),
    )


def _cast_fields(parts: Column, first: int = 0, **types: str) -> dict[str, Column]:
    """Name and cast the parts starting at index ``first``. Integers that overflow 64 bits become null."""
    return {
        name: parts[index].try_cast(dtype)
        for index, (name, dtype) in enumerate(types.items(), start=first)
    }


def _extract_rating_fields(line: Column, separator: str) -> dict[str, Column]:
    parts = _split(
        line, separator, rf"<int>{separator}<int>{separator}<number>(?:{separator}|\z)"
    )
    return _cast_fields(parts, user_id="bigint", item_id="bigint", rating="double")


def _extract_watch_fields(line: Column) -> dict[str, Column]:
    return _cast_fields(
        _split(line, ",", r"<int>,<int>(?:,|\z)"), user_id="bigint", item_id="bigint"
    )


def _extract_matrix_fields(line: Column) -> dict[str, Column]:
    parts = _split(line, "\t", r"<int>:<int>(?::[^\t]*+)?\t<int>(?:\t|\z)")
    return _cast_fields(
        F.split(parts[0], ":"), item_a="bigint", item_b="bigint"
    ) | _cast_fields(parts, first=1, n="bigint")


def _extract_score_fields(line: Column) -> dict[str, Column]:
    parts = _split(line, "\t", r"<int>\t<int>:<number>(?:[:\t]|\z)")
    return _cast_fields(parts, user_id="bigint") | _cast_fields(
        F.split(parts[1], ":"), item_id="bigint", score="double"
    )


def _extract_title_fields(line: Column) -> dict[str, Column]:
    parts = _split(trim_whitespace(line), ",", "<int>,++[^,]")
    full_title = F.array_join(F.slice(parts, 2, F.size(parts)), ",")
    return _cast_fields(parts, item_id="bigint") | {
        "full_title": full_title,
        "title": parts[1],
    }


def _extract_history_fields(line: Column) -> dict[str, Column]:
    def parse_entry(text: Column) -> Column:
        fields = _cast_fields(
            _split(text, ":", r"<int>:<number>(?::|\z)"),
            item_id="bigint",
            rating="double",
        )
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    parts = _split(trim_whitespace(line), "\t", r"<int>\t")
    entries = F.transform(F.split(F.rtrim(parts[1], F.lit(",")), ","), parse_entry)
    return _cast_fields(parts, user_id="bigint") | {"entries": entries}


RATINGS = LineFormat(
    "user,item,rating", partial(_extract_rating_fields, separator=","), IS_VALID_RATING
)
REQUESTS = LineFormat(
    "user<TAB>item<TAB>rating",
    partial(_extract_rating_fields, separator="\t"),
    IS_VALID_RATING,
)
WATCHED = LineFormat("user,item", _extract_watch_fields, IDS_NOT_NULL)
MATRIX = LineFormat(
    "a:b<TAB>n",
    _extract_matrix_fields,
    "item_a IS NOT NULL AND item_b IS NOT NULL AND n IS NOT NULL",
)
SCORES = LineFormat(
    "user<TAB>item:score",
    _extract_score_fields,
    f"{IDS_NOT_NULL} AND {is_finite('score')}",
)
TITLES = LineFormat("item,title", _extract_title_fields, "item_id IS NOT NULL")
HISTORIES = LineFormat(
    "user<TAB>item:rating,...",
    _extract_history_fields,
    f"user_id IS NOT NULL AND forall(entries, e -> e.item_id IS NOT NULL AND {is_finite('e.rating')})",
)


def add_parsed_record(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add a ``record`` struct with the fields of each ``line``; it is null if the line is malformed."""
    fields = line_format.fields(F.col("line"))
    record_expr = (
        f"IF({line_format.valid_if}, struct({', '.join(fields)}), NULL) AS record"
    )
    return lines.withColumns(fields).selectExpr(*lines.columns, record_expr)


def parse(
    lines: DataFrame, line_format: LineFormat, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Parse each well-formed line into typed columns, keeping ``line_id`` if present.

    A malformed line fails the job and is included in the error, unless ``on_malformed`` is ``"skip"``.
    """
    error_message = f"concat('Malformed line in ', file_name, ', expected {line_format.form}: [', line, ']')"
    malformed_exprs = {"fail": f"raise_error({error_message})", "skip": "NULL"}
    if on_malformed not in malformed_exprs:
        raise ValueError(f"on_malformed must be 'fail' or 'skip', not {on_malformed!r}")
    # Use a generator rather than a filter to block predicate pushdown, which would repeat the
    # parsing and could drop a malformed line before it is reported.
    fields_expr = (
        f"inline(IF(record IS NULL, {malformed_exprs[on_malformed]}, array(record)))"
    )
    id_columns = ["line_id"] if "line_id" in lines.columns else []
    return add_parsed_record(lines, line_format).selectExpr(*id_columns, fields_expr)
