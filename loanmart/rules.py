"""Rules that control how strictly a load parses its sources."""

from dataclasses import dataclass

from loanmart.functions.cells import DATE_FORMATS


@dataclass(frozen=True)
class ParsingRules:
    """Parsing options for a load. The defaults reject input that could be misinterpreted.

    Attributes:
        date_forms: accepted date formats, in the order in which they are tried.
        caseless_ids: match ids ignoring ASCII case. Spaces are still significant.
        all_workbook_dates: parse workbook numbers in any date format as dates, not only format 14.
    """

    date_forms: tuple[str, ...] = DATE_FORMATS
    caseless_ids: bool = False
    all_workbook_dates: bool = False


STRICT_RULES = ParsingRules()

# Two-digit years are parsed as 2000 to 2099.
LENIENT_RULES = ParsingRules(
    date_forms=(*DATE_FORMATS, "yyyy-MM-dd'T'HH:mm:ss", "yyyy/M/d", "M/d/yy"),
    caseless_ids=True,
    all_workbook_dates=True,
)
