"""Detect each file's licence from its own notice or the nearest licence file up the folder tree.

Licence-related passages from anywhere in a file are matched against templates by cosine similarity
of sparse TF-IDF vectors over unigrams and bigrams. Document frequencies come from the templates
only, so a file's match does not depend on the rest of the corpus. Only built-in Spark functions
are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.licence_templates import ALL_RIGHTS_RESERVED, get_standard_templates
from marquee.plans.keyed import broadcast_if_small, lookup_join
from marquee.plans.workspace import materialize, materialize_with_sum

UNRECOGNISED = "NOASSERTION"

_LICENCE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
# A passage is licence-related if its lowercased text contains any of these keywords.
_LICENCE_KEYWORDS = "licen|copyright|rights reserved|permission|redistribut|warrant|public domain|creative commons|cc0".split(
    "|"
)
# Boilerplate words that surround a licence name but do not identify the licence.
_STOP_WORDS = """a an and are available code content distributed file identifier is licence licenced license licensed
of program project published released see software spdx terms the this under v version work""".split()
# Patterns for machine-readable SPDX licence expressions.
_SPDX_TERM = r"\(*+[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*+"
_SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_TERM}(?: +(?:OR|AND|WITH) +{_SPDX_TERM})*+)"
_DECLARATION = r"(?i)\blicen[cs]ed under\b|\b(?:released|distributed|available) under\b[^\n]{0,80}\blicen[cs]e\b"
_URL_PATTERN = r"https?://\S+"
_VERSION_AFFIXES = r"v(?=\d)|(?<=\d)\.0(?!\d)"
_WORD = r"\p{L}+|\d+(?:\.\d+)?"
_SENTENCE_DELIMITER = r"\n|\.\s+(?=\p{Lu})"
# A line without letters or digits, such as a blank comment line.
_PARAGRAPH_DELIMITER = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licences(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.7,
    key: str = "doc_id",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``path``, ``licence``, ``similarity``, ``origin`` and ``evidence_path`` for each file.

    ``origin`` is ``licence file`` for files with a licence filename, ``notice`` for other files that declare a
    licence, and ``inherited`` for the rest, which inherit from the nearest ancestor folder with a licence
    file. If there is none, all four result columns are null. A licence file that matches no template is
    ``UNRECOGNISED`` and is still inherited, since it overrides its parent folders. If a folder has several
    licence files, the one with the highest similarity is used, then the first by path.

    A file that declares a licence never inherits one: it is ``UNRECOGNISED`` if no template matches.
    The best match is checked against the file's ``SPDX-License-Identifier``, if present. If they differ,
    as for ``GPL-2.0-only`` or ``MIT OR Apache-2.0``, the SPDX expression is returned with a null similarity.
    Ties between passages resolve to the licence that sorts last.

    ``templates`` has the columns ``licence`` and ``text``, and defaults to the common open licences. Paths
    are separated by ``/``; give each repository its own root folder. Texts are scanned in full, and null
    or empty texts declare no licence. A file with a null path inherits nothing. Duplicate rows and null keys
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    if templates is None:
        template_structs = F.transform(
            F.lit(list(map(list, get_standard_templates()))),
            lambda pair: F.struct(pair[0], pair[1]),
        )
        templates = (
            files.sparkSession.range(1, numPartitions=1)
            .select(F.inline(template_structs))
            .toDF("licence", "text")
        )
    scanned_df = materialize(
        files.select(
            F.col(key).alias("key"),
            F.col(path).alias("path"),
            F.xxhash64(text).alias("content"),
            _extract_licence_passages(F.col(text)).alias("passages"),
        )
    )
    passages = scanned_df.select("content", F.explode("passages").alias("text"))
    best_matches = materialize(
        _select_best_licence(passages, templates, min_similarity)
    )

    is_licence_file = F.col("path").rlike(_LICENCE_FILE)
    licence = F.coalesce("tag", "licence", F.lit(UNRECOGNISED))
    declared_licence = F.struct(
        licence.alias("licence"),
        F.when(licence == F.col("licence"), F.col("similarity")).alias("similarity"),
        F.when(is_licence_file, "licence file").otherwise("notice").alias("origin"),
        F.col("path").alias("evidence_path"),
    )
    passage_text = F.array_join("passages", "\n")
    declaration_cols = {
        "tag": F.nullif(F.regexp_extract(passage_text, _SPDX_TAG, 1), F.lit("")),
        "declares": passage_text.rlike(_DECLARATION),
    }
    file_licences = lookup_join(
        scanned_df.withColumns(declaration_cols).drop("passages"),
        best_matches,
        ["content"],
        "left",
    ).select(
        "key",
        "path",
        F.regexp_extract("path", r"(?s)^.*/", 0).alias("folder"),
        F.when(
            is_licence_file
            | F.col("declares")
            | F.coalesce("tag", "licence").isNotNull(),
            declared_licence,
        ).alias("own"),
    )
    file_licences = materialize(file_licences)
    resolved_df = lookup_join(
        file_licences, _resolve_inherited_licences(file_licences), ["folder"], "left"
    ).withColumn("own", F.coalesce("own", "inherited"))
    return resolved_df.select(
        F.col("key").alias(key), F.col("path").alias(path), "own.*"
    )


def compute_similarities(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` between each passage and every template it shares a term with.

    ``passages`` has a ``passage`` id and its ``text``. ``evidence`` is the scalar projection of the passage
    vector onto the template vector, so it also grows with the amount of matching text.
    """
    keyed_templates = templates.select(
        F.struct("licence", F.xxhash64("text")).alias("template"), "text"
    ).distinct()
    n_templates = keyed_templates.count()
    vocabulary, n_postings = materialize_with_sum(
        _vocabulary(keyed_templates, n_templates), "n_templates"
    )
    weight = F.col("tf") * _idf(F.zeroifnull("n_templates"), n_templates)
    vectors = _compute_term_frequencies(passages).join(
        broadcast_if_small(vocabulary, n_postings), "term", "left"
    )

    # A posting with a null template gives the passage's dot product with itself, and so its norm, in the same pass.
    self_posting = F.array(
        F.struct(F.lit(None).alias("template"), F.col("weight").alias("unit"))
    )
    dot_products = (
        vectors.withColumn("weight", weight)
        .select(
            "passage",
            "weight",
            F.inline(F.coalesce(F.concat("postings", self_posting), self_posting)),
        )
        .groupBy("passage", "template")
        .agg(F.sum(F.col("weight") * F.col("unit")).alias("product"))
    )
    norm = F.sqrt(
        F.max(F.when(F.isnull("template"), F.col("product"))).over(
            Window.partitionBy("passage")
        )
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    scored_df = dot_products.select(
        "passage",
        "template.licence",
        F.round(F.col("product") / norm, 9).alias("similarity"),
        F.round("product", 9).alias("evidence"),
    )
    return scored_df.dropna(subset=["licence"])


def _vocabulary(templates: DataFrame, n_templates: int) -> DataFrame:
    """Build an inverted index from each ``term`` to its ``postings`` of template and L2-normalised TF-IDF weight."""
    weight = F.col("tf") * _idf(
        F.count("*").over(Window.partitionBy("term")), n_templates
    )
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    return (
        _compute_term_frequencies(templates)
        .withColumn("weight", weight)
        .withColumn("unit", F.col("weight") / norm)
        .groupBy("term")
        .agg(
            F.collect_list(F.struct("template", "unit")).alias("postings"),
            F.count("*").alias("n_templates"),
        )
    )


def _idf(doc_freq: Column, n_templates: int) -> Column:
    return F.log((1 + n_templates) / (1 + doc_freq)) + 1


def _extract_licence_passages(text: Column) -> Column:
    """Extract licence-related sentences and paragraphs, plus the concatenation of those paragraphs."""

    def has_licence_keyword(passage: Column) -> Column:
        # Wrap the lowercased text in an array so it is evaluated once for all keywords.
        lowered = F.array(F.lower(passage))
        return F.exists(
            lowered,
            lambda lower_text: F.exists(
                F.lit(_LICENCE_KEYWORDS), lambda keyword: lower_text.contains(keyword)
            ),
        )

    sentences = F.filter(F.split(text, _SENTENCE_DELIMITER), has_licence_keyword)
    paragraphs = F.filter(F.split(text, _PARAGRAPH_DELIMITER), has_licence_keyword)
    joined_paragraphs = F.array(F.concat_ws("\n", paragraphs))
    return F.when(
        has_licence_keyword(text),
        F.array_distinct(F.concat(sentences, paragraphs, joined_paragraphs)),
    )


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    """Return each ``term`` in ``text`` with its sublinear term frequency ``tf``, grouped by the other columns."""
    normalised_text = F.regexp_replace(
        F.lower("text"), f"{_URL_PATTERN}|{_VERSION_AFFIXES}", " "
    )
    words = F.filter(
        F.regexp_extract_all(normalised_text, F.lit(_WORD), 0),
        lambda word: ~word.isin(_STOP_WORDS),
    )
    tokenised_df = texts.withColumn("words", words).drop("text")
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    terms = tokenised_df.withColumn(
        "term", F.explode(F.concat("words", F.array_compact(bigrams)))
    ).drop("words")
    return terms.groupBy(*terms.columns).agg((1 + F.log(F.count("*"))).alias("tf"))


def _select_best_licence(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the licence and similarity of the matched passage with the highest ``evidence`` per ``content`` hash.

    This ranks a full notice above a licence that it only mentions. "All rights reserved" often appears
    alongside a licence grant, so it is selected only when no grant is found.
    """
    passages = passages.withColumn("passage", F.xxhash64("text"))
    # Every later aggregation over a passage's terms reuses this shuffle by passage.
    matches = compute_similarities(
        passages.groupBy("passage").agg(F.min("text").alias("text")), templates
    )
    best_per_passage = (
        matches.filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(F.max(F.struct("similarity", "evidence", "licence")).alias("match"))
    )
    grants_rights = F.col("match.licence") != ALL_RIGHTS_RESERVED
    best_match = F.max(
        F.struct(grants_rights, "match.evidence", "match.similarity", "match.licence")
    )
    matched_passages = lookup_join(
        passages.select("content", "passage").distinct(), best_per_passage, ["passage"]
    )
    return matched_passages.groupBy("content").agg(
        *(best_match[name].alias(name) for name in ("licence", "similarity"))
    )


def _resolve_inherited_licences(file_licences: DataFrame) -> DataFrame:
    """Return the ``inherited`` licence for each ``folder`` with a licence file in it or in an ancestor folder."""
    sort_key = F.struct(-F.zeroifnull("own.similarity"), "path", "own.licence")
    folder_licences = (
        file_licences.filter(F.col("own.origin") == "licence file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.min_by("own", sort_key)
            .withField("origin", F.lit("inherited"))
            .alias("inherited")
        )
    )
    path_parts = F.split("folder", "/")
    ancestors = F.transform(
        path_parts,
        lambda _, depth: F.concat_ws("/", F.slice(path_parts, 1, depth), F.lit("")),
    )
    folder_ancestors = (
        file_licences.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return (
        lookup_join(folder_ancestors, folder_licences, ["ancestor"])
        .groupBy("folder")
        .agg(F.max_by("inherited", F.length("ancestor")).alias("inherited"))
    )
