"""Document-level text quality metrics in pure Spark SQL. All metrics are computed per row, so there is no shuffle."""

from pyspark.sql import DataFrame

from spindlecast.functions.sql import to_aliased_columns, text
from spindlecast.llm.words import WORD

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in is that it with for was on as be have
    der die das und den von zu mit ist nicht ein eine auf im
    le la les de des et un une du que est dans pour pas
    el los las y en por con para del se una no
""".split()
# Abusive terms (English only).
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb idiot imbecile jerk loser moron pathetic scum stupid trash
    worthless
""".split()

_PATTERN_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
    "n_letterless_words": r"[^\p{L}\s](?<!\S\S)[^\p{L}\s]*+(?!\S)",
    "n_shouts": r"[!?][!?]+",
}
_INSULT = rf"(?i)(?<![\p{{L}}\p{{M}}])(?:{'|'.join(INSULTS)})(?![\p{{L}}\p{{M}}])"
_SENTENCE_END = r"[.!?…。:\"”»)]\s*$"


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the metrics used by the quality rules. All are longs, and zero for a null or empty text.

    `n_lines`, `n_dup_lines` (duplicates of an earlier line) and `n_ended_lines` (ending in punctuation) only count
    lines that contain a word. `n_stutters` counts words equal to the next word, and `n_repeat_words` counts words
    covered by an 8-gram that occurs more than once in the text. `n_stop_words` and `n_insults` count distinct matches
    against their word lists; insults match case-insensitively and may be adjacent to any non-letter character.
    """
    # Project each array before a lambda references it, so it is evaluated once per row rather than once per element.
    tokenized_df = docs.selectExpr("doc_id", "coalesce(text, '') AS text").selectExpr(
        "*",
        f"regexp_extract_all(text, {text(WORD)}, 0) AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE {text(WORD)}) AS lines",
    )
    hashed_df = tokenized_df.selectExpr(
        "*", "transform(words, word -> xxhash64(word)) AS grams_1"
    )
    insults_expr = f"transform(regexp_extract_all(text, {text(_INSULT)}, 0), insult -> lower(insult))"
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        **{
            name: f"regexp_count(text, {text(pattern)})"
            for name, pattern in _PATTERN_COUNTS.items()
        },
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_ended_lines": f"size(filter(lines, line -> right(rtrim(line), 2) RLIKE {text(_SENTENCE_END)}))",
        "n_repeat_words": _count_covered_words("repeated_starts"),
        "n_stutters": "size(filter(grams_1, (word, at) -> word = get(grams_1, at + 1)))",
        "n_distinct_words": "size(vocabulary)",
        "n_stop_words": _count_vocabulary_matches(STOP_WORDS),
        "n_insults": f"size(array_distinct({insults_expr}))",
    }
    arrays_df = _with_repeated_window_starts(hashed_df).selectExpr(
        "*", "array_distinct(grams_1) AS vocabulary"
    )
    return arrays_df.select(
        "doc_id",
        *to_aliased_columns(
            {name: f"bigint({expr})" for name, expr in metric_exprs.items()}
        ),
    )


def _with_repeated_window_starts(df: DataFrame) -> DataFrame:
    """Add `repeated_starts`, the sorted positions of duplicate n-grams. Hashes are built by repeatedly doubling n."""
    width = 1
    while width < REPEAT_WINDOW:
        source_col = f"grams_{width}"
        count_expr = f"greatest(size(grams_{width}) - {width}, 0)"
        slice_args = f"slice({source_col}, 1, {count_expr}), slice({source_col}, {width + 1}, {count_expr})"
        width *= 2
        df = df.selectExpr(
            "*", f"zip_with({slice_args}, (a, b) -> xxhash64(a, b)) AS grams_{width}"
        )
    ngram_col = f"grams_{width}"
    sorted_expr = f"sort_array(transform({ngram_col}, (gram, at) -> struct(gram AS gram, at AS at)))"
    duplicates_expr = "filter(sorted, (one, i) -> one.gram = get(sorted, i - 1).gram OR one.gram = get(sorted, i + 1).gram)"
    return df.selectExpr(
        "*",
        f"if(size(array_distinct({ngram_col})) < size({ngram_col}), {sorted_expr}, array()) AS sorted",
    ).selectExpr("*", f"sort_array({duplicates_expr}.at) AS repeated_starts")


def _count_covered_words(starts_col: str) -> str:
    """Build a SQL expression that counts the words covered by the n-grams at the positions in `starts_col`.

    To avoid double counting, each n-gram only contributes its words before the next start; the last contributes all.
    """
    increments_expr = f"transform({starts_col}, (at, i) -> least(get({starts_col}, i + 1) - at, {REPEAT_WINDOW}))"
    return f"aggregate({increments_expr}, 0, (total, words) -> total + words)"


def _count_vocabulary_matches(words: list[str]) -> str:
    hashes = ", ".join(f"xxhash64({text(word)})" for word in words)
    return f"size(array_intersect(vocabulary, array({hashes})))"
