"""Group spelling variants in a corpus by traversing tries stored as an edge table.

Each word is searched in the tries of the other words with a budget of one edit. The frontier is a
table of states (word, position, node, edits), and each join with the edge table advances all states
by one level. A state that reaches a word with exactly one edit has found a neighbour.

Three optimizations keep the frontier small. First, an edit leaves half of a word intact, so words are
indexed both forwards and backwards and the search starts after that half, where the branching factor
is low (Mihov and Schulz 2004). Second, each word length has its own trie. Third, each pair is searched
from one side only: by deleting from the longer word, or by substituting a greater letter.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    endswith,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    struct,
    substring,
    translate,
    udf,
    when,
    xxhash64,
)

from wearline.llm.distributed import checkpoint_and_release_shuffle
from wearline.operators.skew import salted_join
from wearline.sources.storage import new_scratch_dir

# Matches letters in ASCII and in the upper half of Latin-1.
LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH = 5
MIN_COUNT = 3
# A word is treated as a misspelling of a neighbour that is at least this many times as frequent.
MIN_FREQUENCY_RATIO = 2

# Maximum trie depth. Edges hold one letter, or several for words that would otherwise exceed this depth.
MAX_LEVELS = 32
# Nodes with more states than this are salted across multiple tasks.
STATES_PER_TASK = 200_000
# Broadcast threshold for the corrections table. Row size is estimated as both words plus a fixed overhead.
MAX_BROADCAST_BYTES, ROW_OVERHEAD = 64 << 20, 48


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each run of at least `min_length` letters, lowercasing only A-Z.

    Texts are never truncated. Null and empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    tokens = regexp_extract_all("text", lit(f"{LETTER}{{{min_length},}}+"), 0)
    word = col("word")
    # `lower` is much cheaper than `translate`, but would also lowercase Latin-1 capitals.
    is_ascii = F.length(word) == octet_length(word)
    lowercased = when(is_ascii, lower(word)).otherwise(
        translate(word, CAPITALS, CAPITALS.lower())
    )
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def _edge_width(length: Column) -> Column:
    """Return the number of letters per edge in the trie for words of the given length."""
    return greatest(ceil(length / (2 * MAX_LEVELS)), lit(1)).cast("int")


def _assign_trie_roots(words: DataFrame, length_diffs: list[int]) -> DataFrame:
    """Assign each word, `spelled` in both directions, a root `node` in the trie of words `surplus` letters shorter.

    A root represents the first `position` letters. The forward and backward prefixes together cover a word.
    """
    length = F.length("word") - col("surplus")
    backwards = col("backwards")
    half_length = when(backwards, floor(length / 2)).otherwise(ceil(length / 2))
    return (
        words.select("word", explode(lit([False, True])).alias("backwards"))
        .withColumn("surplus", explode(lit(length_diffs)))
        .withColumn("spelled", when(backwards, reverse("word")).otherwise(col("word")))
        .withColumn("position", least(half_length, length - 1).cast("int"))
        .withColumn("node", xxhash64(backwards, length, left("spelled", "position")))
        .drop("word")
    )


def trie_edges(words: DataFrame) -> DataFrame:
    """Build the trie edge table for distinct words: `level`, `node`, `label`, and either `child` or `leaf`.

    An edge used by only one word points to a leaf, which stores that word in its trie's direction.
    """
    length = F.length("spelled")
    width = _edge_width(length)
    depths = sequence("position", length - 1, width)

    def node_id_at(depth: Column) -> Column:
        return xxhash64("backwards", length, left("spelled", depth))

    is_leaf = count("*") == 1
    return (
        _assign_trie_roots(words, [0])
        .select("spelled", "backwards", posexplode(depths).alias("level", "depth"))
        .groupBy(
            node_id_at(col("depth") + width).alias("below"),
            node_id_at(col("depth")).alias("node"),
            substring("spelled", col("depth") + 1, width).alias("label"),
            "level",
        )
        .agg(when(is_leaf, F.min("spelled")).alias("leaf"))
        .select(
            "level",
            "node",
            "label",
            when(isnull("leaf"), col("below")).alias("child"),
            "leaf",
        )
    )


def _advance_states(
    states: DataFrame, edges: DataFrame, max_states_per_node: int
) -> DataFrame:
    """Advance each state along the edges within its edit budget. States that reach a `leaf` are neighbour pairs."""
    spelled = col("spelled")
    length_diff = col("surplus")
    label = col("label")
    width = F.length(label)
    expected_label = substring(spelled, col("position") + 1, width)
    edit_segment = substring(spelled, col("position") + 1, width + length_diff)
    # Apply the edit at the first mismatch, so a state has at most one path to any node.
    can_edit = (
        when(col("edits") > 0, False)
        .when((length_diff == 0) & (label < expected_label), False)
        .when(width == 1, (length_diff == 0) | endswith(edit_segment, label))
        .otherwise(levenshtein(label, edit_segment, 1) == 1)
    )
    cost = when(label == expected_label, 0).when(can_edit, 1)
    return (
        salted_join(
            states,
            edges,
            ["node"],
            ["spelled"],
            rows_per_salt=STATES_PER_TASK,
            most_per_key=max_states_per_node,
        )
        .withColumn("cost", cost)
        .filter(col("cost").isNotNull())
        # The path to a leaf has no further branches, so compare the whole word at once.
        .filter(isnull("leaf") | (levenshtein(spelled, "leaf", 1) == 1))
        .select(
            "backwards",
            "surplus",
            "spelled",
            (col("position") + width + col("cost") * length_diff).alias("position"),
            col("child").alias("node"),
            (col("edits") + col("cost")).alias("edits"),
            "leaf",
        )
    )


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return distinct (`word`, `other`) pairs that differ by one inserted, deleted or substituted code point.

    Input words must be distinct. Null and empty words are ignored, and long words are compared in full.
    """
    spark = words.sparkSession
    words = words.select("word").filter(F.length("word") > 0)
    edges = trie_edges(words)
    edges_dir = new_scratch_dir(spark)
    edges.write.partitionBy("level").parquet(edges_dir)
    edges = spark.read.schema(edges.schema).parquet(edges_dir)

    states = _assign_trie_roots(words, [0, 1]).withColumn("edits", lit(0))
    # The number of states at a root is an upper bound for every node below it.
    max_states_per_node = (
        states.groupBy("node").count().agg(F.max("count")).first()[0] or 0
    )
    matches = None
    for level in range(MAX_LEVELS):
        next_states = checkpoint_and_release_shuffle(
            _advance_states(
                states,
                edges.filter(col("level") == level).hint("merge"),
                max_states_per_node,
            )
        )
        level_matches = next_states.filter(col("leaf").isNotNull())
        matches = level_matches if matches is None else matches.union(level_matches)
        states = next_states.filter(col("leaf").isNull()).drop("leaf")
        if not states.count():
            break

    pair_cols = [
        when(col("backwards"), reverse(name)).otherwise(col(name))
        for name in ("spelled", "leaf")
    ]
    return matches.select(
        least(*pair_cols).alias("word"), greatest(*pair_cols).alias("other")
    ).distinct()


def resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Follow `word` -> `form` links transitively to find each word's `root`. The links must be acyclic.

    Uses pointer jumping: each iteration joins unresolved chains to all chains, doubling the distance covered.
    """
    chains = forms.select("word", col("form").alias("root"), lit(False).alias("ended"))
    while n_unresolved := chains.filter(~col("ended")).count():
        next_hops = chains.toDF("root", "further", "further_ended")
        extended = salted_join(
            chains.filter(~col("ended")),
            next_hops,
            ["root"],
            ["word"],
            "left",
            STATES_PER_TASK,
            most_per_key=n_unresolved,
        ).select(
            "word", coalesce("further", "root"), coalesce("further_ended", lit(True))
        )
        chains = checkpoint_and_release_shuffle(
            chains.filter(col("ended")).union(extended)
        )
    return chains.drop("ended")


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_frequency_ratio: float = MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Return each distinct `word` with its count `n`, neighbour count `n_near`, `form` and `root`.

    Only words with at least `min_length` code points and `min_count` occurrences are included. `form` is the most
    frequent neighbour if its count, `form_n`, is at least `min_frequency_ratio` times `n`, and null otherwise.
    Ties are broken by ascending code-point order. `root` is the last word in the chain of forms.

    Null words and other columns are ignored. Duplicate rows are all counted. Empty input gives an empty result.
    """
    if min_frequency_ratio <= 1:
        raise ValueError(
            "the dominance must be above 1, or two words could be each other's form"
        )
    words = checkpoint_and_release_shuffle(
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )

    # A word's neighbour count is bounded by its length and the alphabet size, so these joins have no hot keys.
    symmetric_pairs = array(
        struct("word", "other"),
        struct(col("other").alias("word"), col("word").alias("other")),
    )
    neighbours = (
        find_single_edit_pairs(words)
        .select(inline(symmetric_pairs))
        .join(words.toDF("other", "other_n"), "other")
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            F.min(struct(-col("other_n"), "other", "other_n")).alias("best"),
        )
    )
    dominant_neighbour = when(
        col("best.other_n") >= min_frequency_ratio * col("n"), col("best")
    )
    word_forms = checkpoint_and_release_shuffle(
        words.join(neighbours, "word", "left").select(
            "word",
            dominant_neighbour["other"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            dominant_neighbour["other_n"].alias("form_n"),
        )
    )
    return word_forms.join(
        resolve_root_forms(word_forms.filter(col("form").isNotNull())), "word", "left"
    ).select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _apply_corrections(
    text: str | None, words: list[str], roots: list[str]
) -> str | None:
    """Replace each of `words` in the text with its root, preserving upper case or an initial capital."""
    if text is None:
        return None
    root_by_word = dict(zip(words, roots))
    to_lower = str.maketrans(CAPITALS, CAPITALS.lower())
    to_upper = str.maketrans(CAPITALS.lower(), CAPITALS)

    def correct_token(match: re.Match) -> str:
        token = match[0]
        word = match[0].translate(to_lower)
        if word not in root_by_word:
            return token
        root = root_by_word[word]
        if token != word and token == token.translate(to_upper):
            return root.translate(to_upper)
        return root[0].translate(to_upper) + root[1:] if token[0] in CAPITALS else root

    return re.sub(f"{LETTER}+", correct_token, text)


def correct_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each `word` in the documents' `text` with its `root`, using the output of `group_variants`.

    Each document is joined only to the corrections it needs, so the corrections table can be any size. Texts are
    never truncated; null texts, empty texts and texts without variants are unchanged. All rows and other columns
    are preserved, including duplicate rows and rows with a null id. Empty input gives an empty result.
    """
    fingerprint = xxhash64("doc_id", "text").alias("doc_id")
    roots = checkpoint_and_release_shuffle(
        variants.filter(col("word") != col("root")).select("word", "root")
    )
    size_bytes = F.sum(octet_length("word") + octet_length("root") + ROW_OVERHEAD)
    size_bytes, min_length = roots.agg(size_bytes, F.min(F.length("word"))).first()
    occurrences = word_occurrences(docs.select(fingerprint, "text"), min_length or 1)
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        misspelled = occurrences.join(broadcast(roots), "word")
    else:
        misspelled = salted_join(
            occurrences, roots, ["word"], ["doc_id"], rows_per_salt=STATES_PER_TASK
        )
    corrections = misspelled.groupBy("doc_id").agg(
        collect_set(struct("word", "root")).alias("own")
    )

    text_to_correct = when(col("own").isNotNull(), make_valid_utf8("row.text"))
    corrected_text = udf(_apply_corrections, "string", useArrow=True)(
        text_to_correct, "own.word", "own.root"
    )
    return (
        docs.select(struct("*").alias("row"), fingerprint)
        .join(corrections, "doc_id", "left")
        .select(
            col("row")
            .withField("text", coalesce(corrected_text, "row.text"))
            .alias("row")
        )
        .select("row.*")
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each word in the documents to its likely correct spelling using `group_variants`.

    If `output_dir` is set, also write the result to `spellings` and the corrected documents to `respelled` under it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    variants = group_variants(word_occurrences(docs))
    if output_dir:
        variants.write.mode("overwrite").parquet(f"{output_dir}/spellings")
        correct_spelling(docs, variants).write.mode("overwrite").parquet(
            f"{output_dir}/respelled"
        )
    return variants
