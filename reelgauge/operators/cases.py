"""Run one computation for several columns, or pairs of columns, in a single pass."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from reelgauge.sources.inputs import create_small_dataframe


class Cases:
    """A fixed list of column combinations, such as every (rating, metric) pair.

    Rows are shuffled with a compact integer ``case_no``, which is mapped back to the column names at
    the end. ``labels`` names the output columns that hold them.
    """

    def __init__(self, labels: Sequence[str], choices: Iterable[str | Sequence[str]]):
        self.labels = list(labels)
        self.choices = [
            (choice,) if isinstance(choice, str) else tuple(choice)
            for choice in choices
        ]

    def stack(
        self, df: DataFrame, aliases: Sequence[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot to one row per input row and case, renaming the case's columns to ``aliases``."""
        structs = ", ".join(
            f"struct({case_no} AS case_no, {', '.join(f'{column} AS {alias}' for column, alias in zip(choice, aliases))})"
            for case_no, choice in enumerate(self.choices)
        )
        return df.selectExpr(*keep, f"inline(array({structs}))")

    def label(self, summary: DataFrame) -> DataFrame:
        """Replace ``case_no`` with the label columns."""
        label_exprs = [
            f"array({', '.join(repr(choice[i]) for choice in self.choices)})[case_no] AS {label}"
            for i, label in enumerate(self.labels)
        ]
        return summary.selectExpr(
            *(
                expr
                for c in summary.columns
                for expr in (label_exprs if c == "case_no" else [c])
            )
        )

    def complete(self, summary: DataFrame, count_columns: Sequence[str]) -> DataFrame:
        """Add a row for each missing case, fill ``count_columns`` with 0, and apply ``label``."""
        all_cases = create_small_dataframe(
            summary.sparkSession,
            [(n,) for n in range(len(self.choices))],
            "case_no int",
        )
        return self.label(
            all_cases.join(summary, "case_no", "left").fillna(0, list(count_columns))
        )
