"""Evaluate stored formulas whose operands reference other rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_extract, when

from tallyhouse.functions.numbers import ratio

FORMULA_PATTERN = r"\A([0-9]+)([-+*/])([0-9]+)\z"


def evaluate_formulas(
    cells: DataFrame, id_col: str, value_col: str, formula_col: str
) -> DataFrame:
    """Evaluate formulas such as '12*46', where 12 and 46 are unique ids in `id_col`, into a double column `answer`.

    The result is null if the formula is null or malformed, if a referenced cell is missing or has a null value,
    or if the divisor is 0.
    """
    left_id, op, right_id = (
        regexp_extract(formula_col, FORMULA_PATTERN, group) for group in (1, 2, 3)
    )
    resolved = cells.withColumns(
        {
            "_left_id": left_id.try_cast("bigint"),
            "_sign": op,
            "_right_id": right_id.try_cast("bigint"),
        }
    )
    for side in ("_left", "_right"):
        resolved = resolved.join(
            cells.select(id_col, value_col).toDF(f"{side}_id", side),
            f"{side}_id",
            "left",
        )
    # Multiplying by a decimal 1 widens integers, so that their sum or product cannot overflow.
    left = expr("_left * 1BD")
    right = col("_right")
    results = {
        "+": left + right,
        "-": left - right,
        "*": left * right,
        "/": ratio(left, right),
    }
    answer = coalesce(
        *[
            when(col("_sign") == op, result.cast("double"))
            for op, result in results.items()
        ]
    )
    return resolved.select(*cells.columns, answer.alias("answer"))
