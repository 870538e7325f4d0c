"""Count the sites that pass each audit in each cube cell.

A site passes about a hundred audits and belongs to about a hundred cells, so one row per site, cell
and audit would dwarf the rest of the cube. Instead, each audit is assigned an index, and a site's passed
audits are encoded as a bitmask (``bits``), with one row per 64-bit ``word``. The row for word 0 also holds
the site's other measures, so audits need no separate join. Additional audits only require more words.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import let, literal, struct_of
from crawlgauge.operators.frames import aggregate
from crawlgauge.technologies.segments import CELL_KEY

AUDITS_TYPE = "array<struct<category: string, id: string, pass_origins: bigint>>"

_BITS_PER_WORD = 64


class AuditBitIndex:
    """Assign a bit index to each distinct audit in the ``passed`` column of ``pages``.

    The audit names are embedded in the query plan as a literal. The cube's all-sites cell lists the same
    names, so the literal is about the size of one result row, regardless of the number of pages.
    """

    def __init__(self, pages: DataFrame):
        audits = sorted(pages.selectExpr("inline(passed)").distinct().collect())
        audits_literal = literal(json.dumps([audit.asDict() for audit in audits]))
        self._names = f"from_json({audits_literal}, 'array<struct<category: string, id: string>>')"
        self._last = max(0, len(audits) - 1)

    @property
    def flags(self) -> dict[str, str]:
        """Column names and SQL expressions for each bit in use, to be summed per cell."""
        return {
            f"bit_{bit}": f"getbit(bits, {bit})"
            for bit in range(min(self._last + 1, _BITS_PER_WORD))
        }

    def by_word(self, pages: DataFrame) -> DataFrame:
        """Explode each page into one row per bitmask word, keeping word 0 and any nonzero words."""
        indices_expr = f"transform(nvl(passed, array()), audit -> int(array_position({self._names}, audit)) - 1)"
        set_bit_lambda = f"(bits, number) -> if(number div {_BITS_PER_WORD} = word, bits | shiftleft(1L, number % {_BITS_PER_WORD}), bits)"
        words_expr = f"transform(sequence(0, {self._last // _BITS_PER_WORD}), word -> aggregate(numbers, 0L, {set_bit_lambda}))"
        explode_expr = (
            f"posexplode({let(words_expr, numbers=indices_expr)}) AS (word, bits)"
        )
        return pages.selectExpr("* EXCEPT (passed)", explode_expr).where(
            "word = 0 OR bits <> 0"
        )

    def by_cell(self, word_counts_df: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Combine the ``flags`` sums per cell and word into one row per cell, with ``measures`` and sorted ``words``."""
        counts_struct = struct_of(
            {"word": "word", "sites": f"array({', '.join(self.flags)})"}
        )
        if self._last < _BITS_PER_WORD:
            return word_counts_df.selectExpr(
                *CELL_KEY, *measures, f"array({counts_struct}) AS words"
            )
        first_word_measures = {
            name: f"max(if(word = 0, {name}, NULL))" for name in measures
        }
        return aggregate(
            word_counts_df,
            CELL_KEY,
            **first_word_measures,
            words=f"sort_array(collect_list({counts_struct}))",
        )

    def named(self, cells_df: DataFrame) -> DataFrame:
        """Replace ``words`` with the decoded ``audits`` column. Audit names make each row several times larger."""
        passed_bits_expr = (
            f"filter(sequence(0, {len(self.flags) - 1}), bit -> sums.sites[bit] > 0)"
        )
        audit_lookup_expr = f"{self._names}[sums.word * {_BITS_PER_WORD} + bit]"
        audit_struct = struct_of(
            {
                "category": f"{audit_lookup_expr}.category",
                "id": f"{audit_lookup_expr}.id",
                "pass_origins": "sums.sites[bit]",
            }
        )
        audits_expr = f"flatten(transform(words, sums -> transform({passed_bits_expr}, bit -> {audit_struct})))"
        return cells_df.selectExpr("* EXCEPT (words)", f"{audits_expr} AS audits")
