"""Join strings at an edit distance of exactly one, without approximation."""

from pyspark.sql import DataFrame

from vouchline.operators.relational import lookup_join


def join_on_single_edit(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return row pairs where one character insertion, deletion or substitution turns ``left_col`` into ``right_col``.

    The join key is the string left after deleting a character *and* the deletion position, so the join yields only
    true matches, however many strings are similar. This needs one key per character. To avoid generating those keys
    for most strings, a blocking step first keeps only the strings that share their first or second half with a string
    on the other side, since a single edit cannot affect both halves.
    """
    left_blocks = _with_blocking_keys(left, left_col, length_changes="-1, 0, 1")
    right_blocks = _with_blocking_keys(right, right_col, length_changes="0")

    # Position to delete on each side (0 for none) for a substituted, missing or extra character in the left string.
    delete_positions = "stack(3, at, at, 0, at, at, 0) AS (typed_cut, known_cut)"
    left_variant = _delete_char_sql(left_col, "typed_cut")
    right_variant = _delete_char_sql(right_col, "known_cut")
    left_edits = (
        _filter_by_blocking_keys(left_blocks, right_blocks)
        .selectExpr("*", f"explode(sequence(1, length({left_col}) + 1)) AS at")
        .selectExpr(*left.columns, delete_positions)
        .selectExpr("*", f"xxhash64({left_variant}) AS rest")
    )
    right_edits = (
        _filter_by_blocking_keys(right_blocks, left_blocks)
        .selectExpr("*", f"explode(sequence(0, length({right_col}))) AS known_cut")
        .selectExpr("*", f"xxhash64({right_variant}) AS rest")
    )
    # Spark's size estimates ignore explode, so without the hint it might broadcast far more data than estimated.
    return (
        left_edits.join(right_edits.hint("shuffle_merge"), ["rest", "known_cut"])
        .where(f"{left_col} != {right_col} AND {left_variant} = {right_variant}")
        .select(*left.columns, *right.columns)
        .distinct()
    )


def _delete_char_sql(text_col: str, position: str) -> str:
    """Return SQL that deletes the character at ``position`` from ``text_col``. Position 0 deletes nothing."""
    return f"concat(left({text_col}, {position} - 1), substring({text_col}, {position} + 1))"


def _with_blocking_keys(df: DataFrame, text_col: str, length_changes: str) -> DataFrame:
    """Explode each row into blocking keys: hashes of the first and second half for each possible match length."""
    prefix_hash = f"xxhash64(size, true, left({text_col}, int(size DIV 2)))"
    suffix_hash = f"xxhash64(size, false, right({text_col}, int(size - size DIV 2)))"
    return (
        df.selectExpr("*", f"explode(array({length_changes})) AS change")
        .selectExpr("*", f"length({text_col}) + change AS size")
        .selectExpr(
            *df.columns, f"explode(array({prefix_hash}, {suffix_hash})) AS half"
        )
    )


def _filter_by_blocking_keys(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return (
        lookup_join(df, other_df.select("half").distinct(), "half", "left_semi")
        .drop("half")
        .distinct()
    )
