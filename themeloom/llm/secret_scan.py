"""Finding and redacting credentials in text, with built-in functions only.

Generous patterns propose candidates, and a random forest removes the false positives. The forest
is fitted on labelled findings and then written as one SQL expression, so that every document is
scanned and redacted where it lies, without a shuffle.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from themeloom.llm.frames import column, sample_by_hash, unique_column_name
from themeloom.runtime import materialize

LABELLED_FINDINGS_SCHEMA = (
    "before string, candidate string, after string, path string, is_secret boolean"
)
REDACTION = "[SECRET]"
CONTEXT_CHARS = 40

# Words that names, placeholders and prose are made of, and that random strings lack.
DICTIONARY = """
    able access account action admin and api application auth base build cache change check client
    code common config connection content context control count create data default delete demo
    document dummy element enter environment error event example factory fake field file find format
    from function get group handler header here host image index ing input insert instance item key
    length line list load local login manager ment message method model module name network new
    number object option order output page parameter pass password path placeholder point private
    process product project provider public query read record redacted replace request required
    resource response result sample search secret server service session set source start state
    status storage string system table test text the this time tion token type update user util
    value version view window with word work write your
""".split()
# How the credentials of well-known services, web tokens and key files begin.
VENDOR_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gh[oprsu]_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "[rs]k_live_",
    "sk-",
    "xox[abprs]-",
)
CREDENTIAL_WORDS = "auth(?!or\\b)|bearer|credential|key|pass|pwd|secret|token"
DIGEST_WORDS = (
    "checksum|commit|digest|etag|hash|integrity|md5|revision|sha-?\\d|uuid|_id\\b"
)
# Whole words of a path, between its slashes, dots, hyphens and underscores.
SAMPLE_PATH_WORDS = "examples?|fixtures?|lock|mocks?|samples?|specs?|tests?"
SETTINGS_PATH_WORDS = "configs?|env|ini|json|properties|secrets?|settings|ya?ml"

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_VALUE_CHAR = r"[\w!#$%*+/@^~-]"
_PEM_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?"
_LINE_BREAK = r"(?:\s|\\[nr])++"
_PEM_HEADER = r"(?:Proc-Type|DEK-Info): [\w,-]++|(?:Comment|Version): (?:[^\r\n\\-]++|-(?!----))*+"
# A key file, also as a string with escaped line breaks, up to its end mark or its last long line.
_PEM_BLOCK = (
    rf"-----BEGIN {_PEM_LABEL}-----(?:{_LINE_BREAK}(?:{_PEM_HEADER}))*+"
    rf"(?:[A-Za-z0-9+/=\s\\]*+-----END {_PEM_LABEL}-----|(?:{_LINE_BREAK}[A-Za-z0-9+/=]{{20,}}+)++)"
)
_AFTER_ANY_NAME = r"""(?<=[=:][ \t]{0,2}["']?)(?!//)"""
_NAME_END = rf"""\w{{0,{CONTEXT_CHARS}}}["']?"""
# The short look back comes first, and spares the words of prose the long one.
_AFTER_CREDENTIAL_NAME = (
    r"""(?<=[=:>"']|[=:> \t][ \t])(?!\w{0,16}:?//)"""
    rf"""(?<=(?i:{CREDENTIAL_WORDS}){_NAME_END}[ \t]{{0,16}}[=:>]{{1,2}}[ \t]{{0,16}}["']?)"""
)
_QUOTED_VALUE = r"""(?<=")[!#-~]{8,}+(?=")|(?<=')[!-&(-~]{8,}+(?=')"""
_DOTTED_VALUE = (
    rf"(?=[.{_VALUE_CHAR}]{{8}}){_VALUE_CHAR}++(?:\.{_VALUE_CHAR}++)*+={{0,2}}"
)
# A mark inside a password without quotes, unless it opens the next parameter of a URL.
_INNER_PUNCTUATION = r"(?:[.()\[\]{}]|[&?](?!amp;|[\w.\[\]-]++=))"
# A call, subscript or template, whose bracket closes soon and not in the middle of a word.
_CODE_EXPRESSION = r"[$\w.]*+[(\[{][^\n]{0,80}?[)\]}](?!\w)"
_PUNCTUATED_VALUE = rf"(?!{_CODE_EXPRESSION})(?=(?:{_INNER_PUNCTUATION}|{_VALUE_CHAR}){{8}})(?:{_INNER_PUNCTUATION}*+{_VALUE_CHAR}++)++={{0,2}}"
# The folders of a webhook's address after which its token begins.
_WEBHOOK_PATH = "(?:[Hh]ooks?|com/services)/"
_WEBHOOK_TOKEN = f"(?<=/)(?<={_WEBHOOK_PATH}){_TOKEN_CHAR}{{16,}}+"
_NO_WEBHOOK_AHEAD = f"(?!{_TOKEN_CHAR}*?{_WEBHOOK_PATH}{_TOKEN_CHAR}{{16}})"
# A web token, the password of a URL with slashes or with dots, a credential's whole value, any
# assigned value, or a long run.
_VALUE_PATTERNS = (
    rf"eyJ{_TOKEN_CHAR}{{8,}}+\.{_TOKEN_CHAR}{{8,}}+\.{_TOKEN_CHAR}{{8,}}+",
    rf"{_AFTER_ANY_NAME}[\w!#$%*+/^~-]{{8,}}+(?=@[\w.-]++(?![!#$%(*@]))",
    r"(?<=[\w/]:)[\w!$%&*+.^~-]{8,}+(?=@[\w.-]++(?![!#$%(*@]))",
    rf"{_AFTER_CREDENTIAL_NAME}(?:{_QUOTED_VALUE}|{_PUNCTUATED_VALUE}|{_DOTTED_VALUE})",
    rf"{_AFTER_ANY_NAME}{_VALUE_CHAR}{{8,}}+={{0,2}}",
    rf"(?={_TOKEN_CHAR}{{20}}){_NO_WEBHOOK_AHEAD}{_TOKEN_CHAR}++={{0,2}}",
    rf"(?={_TOKEN_CHAR}{{16}}){_NO_WEBHOOK_AHEAD}[A-Za-z+/_-]*+\d{_TOKEN_CHAR}*+={{0,2}}",
)
CANDIDATE_PATTERN = rf"{_PEM_BLOCK}|{_WEBHOOK_TOKEN}|(?<!{_TOKEN_CHAR})(?=[!#-~]{{8}})(?:{'|'.join(_VALUE_PATTERNS)})"

_TREE_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_SUM_STRIDE = 256


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let_sql(body: str, **values: str) -> str:
    """SQL that works out each value once, in order, however often lambdas in the body use it."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _features_sql(finding: str) -> str:
    """SQL for the array of numbers that describe a struct with the fields of a finding."""
    value = f"{finding}.candidate"
    path = f"coalesce({finding}.path, '')"
    before = f"right(coalesce({finding}.before, ''), {CONTEXT_CHARS})"
    after = f"left(coalesce({finding}.after, ''), {CONTEXT_CHARS})"
    alphabets = (string.ascii_lowercase, string.digits)
    successions = "|".join(
        f"{a}(?={b})" for run in alphabets for a, b in zip(run, run[1:])
    )

    def share(pattern: str) -> str:
        return f"1 - length(regexp_replace({value}, {_quote_sql_string(pattern)}, '')) / length({value})"

    def holds(text: str, pattern: str) -> str:
        return f"{text} RLIKE {_quote_sql_string(pattern)}"

    def in_path(words: str) -> str:
        return holds(path, rf"(?i)(?<!\pL)(?:{words})(?!\pL)")

    def just_before(words: str) -> str:
        return holds(before, rf"(?i)(?:{words})\w*\W*(?:is\W+)?$")

    features = {
        "length": f"length({value})",
        "class changes": share(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
        ),
        "letter and digit changes": share(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "consonant after consonant": share(
            "(?i)[b-df-hj-np-tv-xz](?=[b-df-hj-np-tv-xz])"
        ),
        "repeats and successions": share(rf"(?i)(.)(?=\1)|{successions}"),
        "digits": share(r"\d"),
        "capitals": share("[A-Z]"),
        "hexadecimal digits": share("[0-9A-Fa-f]"),
        "dictionary coverage": share(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "vendor prefix": holds(value, f"^(?:{'|'.join(VENDOR_PREFIXES)})"),
        "path of samples": in_path(SAMPLE_PATH_WORDS),
        "path of settings": in_path(SETTINGS_PATH_WORDS),
        "credential word before": just_before(
            rf"{CREDENTIAL_WORDS}|://[\w.-]*:|hook\S*/"
        ),
        "digest word before": just_before(DIGEST_WORDS),
        "credential word after": holds(after, f"(?i){CREDENTIAL_WORDS}"),
        "assigned": holds(before, r"""[=:>]\s*["']?$"""),
    }
    return f"array({', '.join(f'double({feature})' for feature in features.values())})"


def _tree_to_sql(lines: Iterator[re.Match]) -> str:
    feature, threshold, vote = next(lines).groups()
    if vote is not None:
        return str(round(float(vote)))
    return f"IF(x[{feature}] <= {threshold}D, {_tree_to_sql(lines)}, {_tree_to_sql(lines)})"


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL over the array ``x`` of a finding's features; each votes 0 or 1."""

    trees: tuple[str, ...]

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "Forest":
        """The trees of a model that was fitted on ``describe_findings``."""
        lines = _TREE_LINE_PATTERN.finditer(model.toDebugString)
        return cls(tuple(_tree_to_sql(lines) for _ in range(model.getNumTrees)))

    def score(self, finding: str) -> str:
        """SQL for the share of the trees that take a finding for a secret."""
        votes = f"aggregate(array({', '.join(self.trees)}), 0, (votes, vote) -> votes + vote)"
        return _let_sql(f"{votes} / {len(self.trees)}", x=_features_sql(finding))


def featurize_findings(findings: DataFrame) -> DataFrame:
    """Add the ``features`` of each row's struct ``finding``, and ``is_secret`` as its ``label``."""
    features = array_to_vector(expr(_features_sql("finding")))
    return findings.withColumns(
        {"features": features, "label": expr("double(is_secret)")}
    )


def fit_forest(
    findings: DataFrame,
    trees: int = 21,
    depth: int = 8,
    max_findings: int = 100_000,
    seed: int = 0,
) -> Forest:
    """Fit a forest on at most ``max_findings`` rows of ``LABELLED_FINDINGS``, drawn by hash.

    Rows without a candidate or a label are ignored. It is an error if only one label is left.
    """
    usable = (
        findings.selectExpr(
            "struct(before, candidate, after, path) AS finding", "is_secret"
        )
        .filter("finding.candidate != '' AND is_secret IS NOT NULL")
        .withColumn("draw", xxhash64(lit(seed), "finding"))
    )
    drawn = sample_by_hash(usable, max_findings, usable.count())
    examples = materialize(featurize_findings(drawn).select("features", "label"))
    if examples.select("label").distinct().count() < 2:
        raise ValueError(
            "the labelled findings must hold both secrets and false positives"
        )
    learner = RandomForestClassifier(
        minInstancesPerNode=2, featureSubsetStrategy="0.4", seed=seed
    )
    return Forest.of(learner.setParams(numTrees=trees, maxDepth=depth).fit(examples))


def _bind_candidates_sql(body: str, scanned: str, **values: str) -> str:
    """SQL in which ``found`` lists the candidates of a struct of text and path.

    ``gaps`` holds the text around them, one piece more. ``before`` and ``after`` run on through
    neighbouring candidates, because a long name of a credential is a candidate itself.
    """
    pattern = _quote_sql_string(CANDIDATE_PATTERN)
    width = CONTEXT_CHARS
    # Cutting by offset would walk the text from its start for every candidate. No candidate is
    # empty, so as many neighbours as the window has characters always fill it.
    earlier = (
        f"array_join(slice(tails, greatest(i - {width}, 0) + 1, least(i, {width})), '')"
    )
    later = f"array_join(slice(heads, i + 2, {width}), '')"
    finding = (
        f"named_struct('before', right(concat({earlier}, gaps[i]), {width}), 'candidate', hit, "
        f"'after', left(concat(gaps[i + 1], {later}), {width}), 'path', {scanned}.path)"
    )
    return _let_sql(
        body,
        hits=f"regexp_extract_all(coalesce({scanned}.text, ''), {pattern}, 0)",
        gaps=f"IF(size(hits) = 0, array({scanned}.text), split({scanned}.text, {pattern}, -1))",
        tails=f"transform(hits, (hit, i) -> right(concat(gaps[i], hit), {width}))",
        heads=f"transform(hits, (hit, i) -> left(concat(hit, gaps[i + 1]), {width}))",
        found=f"transform(hits, (hit, i) -> {finding})",
        **values,
    )


def _cumulative_sum_sql(numbers: str) -> str:
    """SQL for the sum up to each element of an array; subtotals keep long arrays affordable."""

    def total(array: str, start: str, count: str) -> str:
        return f"aggregate(slice({array}, {start} + 1, {count}), 0, (so_far, n) -> so_far + n)"

    strides = f"sequence(0, int(size({numbers}) / {_SUM_STRIDE}))"
    stride = _SUM_STRIDE
    earlier = total("subtotals", "0", f"int(i / {stride})")
    recent = total(numbers, f"i - i % {stride}", f"i % {stride} + 1")
    return _let_sql(
        f"transform({numbers}, (unused, i) -> {earlier} + {recent})",
        subtotals=f"transform({strides}, k -> {total(numbers, f'k * {stride}', str(stride))})",
    )


def _with_scan_input(documents: DataFrame, text_column: str, path_column: str | None):
    name = unique_column_name(documents, "scanned")
    path = (column(path_column) if path_column else lit(None)).cast("string")
    scanned = struct(column(text_column).alias("text"), path.alias("path"))
    return documents.withColumn(name, scanned), name


def list_candidates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = "source",
) -> DataFrame:
    """One row per candidate, with the document's id. With ``is_secret`` added, it can be fitted."""
    rows, scanned = _with_scan_input(documents, text_column, path_column)
    return rows.select(
        column(id_column), inline(expr(_bind_candidates_sql("found", scanned)))
    )


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    text_column: str = "text",
    path_column: str | None = "source",
    threshold: float = 0.5,
    redaction: str = REDACTION,
    result_column: str = "scan",
) -> DataFrame:
    """Add a struct of each whole text's ``n_candidates``, ``secrets`` and ``redacted`` text.

    A secret is a candidate whose score reaches ``threshold``. It is given by ``start``, in code
    points from 0, ``length`` and ``score``; its value is in no part of the result. ``path_column``
    names where the text is from, and may be null. A null text has no candidates and stays null.
    Rows are scanned alone, so repeated rows get equal results and an empty table gives none. A
    column named like the result is replaced; no other name can clash.
    """
    rows, scanned = _with_scan_input(documents, text_column, path_column)
    confirmed = f"scores[i] >= {float(threshold)}D"
    span = "named_struct('start', ends[i] - length(hit), 'length', length(hit), 'score', scores[i])"
    piece = f"concat(IF({confirmed}, {_quote_sql_string(redaction)}, hit), gaps[i + 1])"
    result = _bind_candidates_sql(
        "named_struct('n_candidates', size(hits), "
        f"'secrets', filter(transform(hits, (hit, i) -> {span}), (unused, i) -> {confirmed}), "
        f"'redacted', concat(gaps[0], array_join(transform(hits, (hit, i) -> {piece}), '')))",
        scanned,
        scores=f"transform(found, finding -> {forest.score('finding')})",
        steps="transform(hits, (hit, i) -> length(gaps[i]) + length(hit))",
        ends=_cumulative_sum_sql("steps"),
    )
    return rows.withColumn(result_column, expr(result)).drop(scanned)


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    text_column: str = "text",
    path_column: str | None = "source",
    length_column: str = "n_chars",
) -> DataFrame:
    """The documents in their own columns, with every secret of the text replaced.

    A ``length_column``, if there is one, follows the change. Other rows stay exactly as they are.
    """
    scan = unique_column_name(documents, "scan")
    scanned = scan_secrets(
        documents, forest, text_column, path_column, result_column=scan
    )
    changed = {text_column: col(scan)["redacted"]}
    if dict(documents.dtypes).get(length_column) in ("int", "bigint"):
        shortened = when(size(col(scan)["secrets"]) > 0, length(changed[text_column]))
        changed[length_column] = shortened.otherwise(column(length_column))
    return scanned.withColumns(changed).drop(scan)
