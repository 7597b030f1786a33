"""Secrets in text: long mixed strings, sorted out by a random forest.

Candidates are long runs of letters, digits and a few signs that hold a digit or
begin like a known kind of key, whatever is assigned to a name such as "password"
or "token", and passwords in addresses.  A candidate's length, its changes between kinds of characters, how much of it are dictionary
words, whether it is part of a path, and the words beside it go into a random
forest trained on labelled findings, which removes the false positives.  The
trained trees are turned into one SQL expression, so documents are scanned and
redacted where they are read, without a join or a shuffle.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN_KEY = (r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsru]_[A-Za-z0-9]{20}|github_pat_|glpat-[A-Za-z0-9_-]{16}|xox[abprs]-|AIza[A-Za-z0-9_-]{30}"
             r"|sk-[A-Za-z0-9]{20}|[sr]k_live_|hf_[A-Za-z0-9]{20}|npm_[A-Za-z0-9]{20})")
RUN = rf"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9]|{KNOWN_KEY})[A-Za-z0-9_+/-]{{12,}}+={{0,2}}"
# What stands between the name and the value of an assignment.  The short form is tried first, as it rules out most places.
ASSIGNS = r"[:=]>?\s{0,3}[\"'`]?(?:[Bb]earer |[Bb]asic )?"
SECRET_NAME = r"(?i:passwor[dt]|passwd|passphrase|pass|pwd|secret|token|credentials?|key|auth|authorization)[0-9]?(?:[_-]\w{1,16})?"
# A value goes on to a space or quote, without the punctuation after it and without the next setting of "a=1;b=2".
VALUE = (r"(?:(?<=[\"'`])[^\s\"'`]{4,}+(?=[\"'`])"
         r"|[^\s\"'`&;.,:)\]}]*+(?:[&;.,:)\]}]++(?<![&;](?=\w{1,40}=))(?![\s\"'`]|$)[^\s\"'`&;.,:)\]}]*+)*+)")
ASSIGNED = (rf"(?<=[:=>\s\"'`])(?=[^\s\"'`]{{4}})(?<={ASSIGNS})(?<={SECRET_NAME}[\"']?\s{{0,3}}{ASSIGNS})"
            rf"(?!(?i:bearer|basic)\s){VALUE}(?<=[^\s\"'`]{{4}})")
# Parts of an address are at most as long as an address that clients accept.
IN_ADDRESS = r"(?<=:)(?<=://[^\s/:@]{0,2000}:)[^\s/]{1,2000}(?=@)"
CANDIDATE = f"{IN_ADDRESS}|{ASSIGNED}|{RUN}"
# Characters before and after a candidate whose words are looked at.
BEFORE, AFTER = 40, 20
WORDS = (
    "the|and|for|with|from|this|that|your|here|test|example|sample|dummy|change|token|secret|password|pass|word|key|user|name|"
    "data|file|image|page|index|version|release|build|report|number|order|item|part|docs|http|html|json|www|com|org|net"
)
SECRET_WORD = r"(?i)(key|token|secret|passw|pwd|credential|auth|bearer|private|access)[a-z_-]*[\"']?\s*[:=]?\s*[\"']?$"
HARMLESS_WORD = r"(?i)\b(sha-?[0-9]*|md5|commit|revision|checksum|digest|hash|uuid|etag|isbn|phone|order|card|id)\W*$"
PASSWORD_WORD = r"(?i)(pass|pwd)[a-z0-9_-]*[\"']?\s*[:=]>?\s*[\"'`]?$"
# Values that name or hide a secret instead of giving it: variables, calls, addresses and stars.
REFERENCE = r"^[$<{%\[(]|^\W+$|^[xX*.]+$|^[a-z]+://|^[A-Za-z_]+([.][A-Za-z_]+)*[(\[]|^[A-Za-z_]+([.][A-Za-z_]+)+$"


def _quoted(pattern: str) -> str:
    """The pattern as a SQL string."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


# SQL of every feature of a candidate ``c`` (value, before, after).
FEATURES = {
    "length": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', '')) / length(c.value)",
    "capitals": "length(regexp_replace(c.value, '[^A-Z]', '')) / length(c.value)",
    "transitions": "regexp_count(c.value, '(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])') / length(c.value)",
    "dictionary": f"1 - length(regexp_replace(lower(c.value), '{WORDS}', '')) / length(c.value)",
    "separators": "length(regexp_replace(c.value, '[^_/-]', '')) / length(c.value)",
    "path": "cast(c.before rlike '[./@#?&%]$' or c.after rlike '^[./@?&#%][A-Za-z0-9]' as int)",
    "assigned": "cast(c.before rlike '[:=]\\\\s*[\\\"\\']?$' as int)",
    "secret_word": f"cast(c.before rlike {_quoted(SECRET_WORD)} as int)",
    "harmless_word": f"cast(c.before rlike r'{HARMLESS_WORD}' as int)",
    "password_word": f"cast(c.before rlike {_quoted(PASSWORD_WORD)} as int)",
    "known_key": f"cast(c.value rlike {_quoted('^' + KNOWN_KEY)} as int)",
    "in_address": "cast(c.before rlike '://[^\\\\s/:@]*:$' and c.after like '@%' as int)",
    "reference": f"cast(c.value rlike {_quoted(REFERENCE)} as int)",
}
TREES, DEPTH = 15, 6
EXAMPLES = 4_000
MARK = "[SECRET]"


def labelled_findings(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """``(value, before, after, label)``: invented findings of known kinds, 1 for secrets, spread evenly over the kinds.

    The strings are made from hashes of the row number; none of them opens anything.
    """
    hexed, more = "sha1(cast(id as string))", "sha1(concat('x', id))"
    base64 = f"translate(base64(unhex({hexed})), '=', '')"
    capital = f"translate(upper(substr({more}, 1, 16)), '0123456789', 'GHJKLM2N3P4R5S6T')"
    digits = f"translate({hexed}, 'abcdef', '482915')"
    word = f"translate({more}, '0123456789abcdef', 'etaoinshrdlucmfw')"
    uuid = f"concat_ws('-', substr({hexed}, 1, 8), substr({hexed}, 9, 4), substr({hexed}, 13, 4), substr({hexed}, 17, 4), substr({hexed}, 21, 12))"
    letters = f"translate({base64}, '0123456789+/', 'gHjKmNpQrStV')"
    # A number that does not follow the order of the kinds.
    pick = "crc32(cast(id as string))"
    password = f"element_at(array('password=', 'password: ', 'Password = \"', 'db_password=', 'passwd: ', 'PWD=', '\"password\": \"'), cast({pick} % 7 + 1 as int))"
    name = f"element_at(array('token: ', 'key: ', 'key = ', 'secret: ', 'auth=', 'access_token = '), cast({pick} % 6 + 1 as int))"
    words = f"concat_ws('-', substr({word}, 1, 4 + {pick} % 4), substr({word}, 9, 5), substr({word}, 15, 3 + {pick} % 5), substr({word}, 24, 6))"
    short = f"concat(substr({word}, 1, 5 + {pick} % 4), {pick} % 100)"
    signs = f"concat(initcap(substr({word}, 1, 3 + {pick} % 3)), {pick} % 10, substr({word}, 9, 3), substr('&!#$%*?', 1 + {pick} % 7, 1), id % 7, '!', substr({word}, 14, {pick} % 5))"
    tiny = f"concat(substr({word}, 1, 2 + {pick} % 2), {pick} % 90 + 10, substr('!#$%*?', 1 + {pick} % 6, id % 2))"
    reference = (f"element_at(array('${{DB_PASSWORD}}', '<your-password>', '********', 'xxxxxxxx', '%(password)s', 'getpass.getpass()', "
                 f"concat('os.environ[', substr({word}, 1, 6), ']'), concat(substr({word}, 1, 5), '.', substr({word}, 7, 6)), "
                 f"concat('https://', substr({word}, 1, 7), '.example/', substr({word}, 9, 5))), cast({pick} % 9 + 1 as int))")
    some = f"concat(substr({word}, 1, 7), ' ', substr({word}, 8, 5))"
    kinds = [
        (hexed, f"concat({some}, ' token = \"')", "'\" '", 1),
        (f"concat('AKIA', {capital})", f"concat({some}, ' ')", "' '", 1),
        (f"concat('AKIA', {capital})", f"concat({some}, ', aws_key: ')", "'. '", 1),
        (f"substr({hexed}, 1, 12 + id % 9)", f"concat({some}, ' password=')", "' '", 1),
        (f"concat('ghp_', {base64})", f"concat({some}, ' ')", "' '", 1),
        (base64, f"concat({some}, ' api_key: ')", f"concat(' ', {some})", 1),
        (f"substr({base64}, 1, 24)", f"concat({some}, ' secret = ''')", "''' '", 1),
        (f"concat('AKIA', translate({capital}, '0123456789', 'QRSTUVWXYZ'))", f"concat({some}, ' ')", "' '", 1),
        (letters, f"concat({some}, ' ', {name})", "' '", 1),
        (words, f"concat({some}, ' ', {password})", "' '", 1),
        (short, f"concat({some}, ' ', {password})", "' '", 1),
        (signs, f"concat({some}, ' ', {password})", "' '", 1),
        (tiny, f"concat({some}, ' ', {password})", "' '", 1),
        (f"if({pick} % 2 = 0, {short}, {words})", f"concat({some}, ' postgres://', substr({word}, 30, 5), ':')", "'@db.example/main '", 1),
        (f"substr({word}, 1, 4 + {pick} % 9)", f"concat({some}, ' ', {password})", f"concat(' ', {some})", 0),
        (f"substr({word}, 1, 4 + {pick} % 9)", f"concat({some}, ' ', {name})", f"concat(' ', {some})", 0),
        (words, f"concat({some}, ' ', {name})", f"concat(' ', {some})", 0),
        (reference, f"concat({some}, ' ', {password})", "' '", 0),
        (reference, f"concat({some}, ' ', {name})", "' '", 0),
        (f"substr({digits}, 1, 12 + id % 9)", f"concat({some}, ' ')", f"concat(' ', {some})", 0),
        (f"substr({digits}, 1, 16)", "'Card number: '", "'. '", 0),
        (hexed, f"concat({some}, ' commit ')", "' '", 0),
        (f"concat({hexed}, substr({more}, 1, 24))", "'sha256: '", "' '", 0),
        (uuid, f"concat({some}, ' id=')", "' '", 0),
        (f"concat('/', substr({word}, 1, 8), '/', substr({word}, 9, 9), '-', id, '/', substr({word}, 20, 5))",
         f"concat('see https://', substr({word}, 1, 8), '.example')", "'.html '", 0),
        (f"concat(substr({word}, 1, 9), '-', id, '-', substr({word}, 12, 6))", f"concat({some}, ' ')", "' '", 0),
        (f"concat(substr({word}, 1, 14), id % 10)", f"concat({some}, ' ')", f"concat(' ', {some})", 0),
        ("concat('your_token_', id, '_here')", "'token = \"'", "'\" '", 0),
        ("concat('example-password-', id)", "'password='", "' '", 0),
        (f"concat('555-', substr({digits}, 1, 3), '-', substr({digits}, 4, 4))", f"concat({some}, ' ')", "' '", 0),
        (f"concat('2024-06-', 10 + id % 20, 'T', 10 + id % 12)", f"concat({some}, ' at ')", "':00 '", 0),
    ]
    made = F.array(*(F.expr(f"struct({v} as value, {b} as before, {a} as after, {label} as label)") for v, b, a, label in kinds))
    return spark.range(rows).select(F.element_at(made, (F.col("id") % len(kinds) + 1).cast("int")).alias("c")).select("c.*")


def _tree_sql(lines: list[str]) -> str:
    """One printed tree as nested CASE expressions over the feature array ``c.f``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return "1" if float(line.split(":")[1]) > 0.5 else "0"
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_sql(lines)
    lines.pop(0)
    return f"CASE WHEN c.f[{feature}] <= {bound}D THEN {low} ELSE {_tree_sql(lines)} END"


def fit_secret_filter(findings: DataFrame, seed: int = 7) -> str:
    """Train the forest on ``findings(value, before, after, label)``; returns the share of its trees that vote "secret" as SQL."""
    rows = findings.select("label", F.struct("value", "before", "after").alias("c")) \
        .select("label", *(F.expr(f"cast({sql} as double)").alias(name) for name, sql in FEATURES.items()))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(vectors)
    trees = [tree.toDebugString.strip().split("\n")[1:] for tree in forest.trees]
    return f"({' + '.join(_tree_sql(lines) for lines in trees)}) / {len(trees)}"


def _with_candidates(docs: DataFrame, votes: str) -> DataFrame:
    """Add ``_between``, the text cut at every candidate, and ``_found``, the candidates with their share of votes."""
    pattern = F.lit(CANDIDATE)
    cut = docs.withColumn("_values", F.regexp_extract_all("text", pattern, F.lit(0))) \
        .withColumn("_between", F.when(F.size("_values") > 0, F.split("text", CANDIDATE, -1)))
    return cut.withColumn("_found", F.expr(f"""
        transform(
          transform(
            transform(_values, (v, i) -> struct(v as value, right(concat(if(i > 0, _values[i - 1], ''), _between[i]), {BEFORE}) as before, left(_between[i + 1], {AFTER}) as after)),
            c -> struct(c.value as value, c.before as before, array({', '.join(f'cast({sql} as double)' for sql in FEATURES.values())}) as f)),
          c -> struct(c.value as value, c.before as before, {votes} as score))"""))


def find_secrets(docs: DataFrame, votes: str) -> DataFrame:
    """``(doc_id, nth, secret, before, score)`` of every secret in the whole texts.

    ``nth`` counts the candidates of a text from 0, ``before`` is the text in front
    of the secret and ``score`` the share of trees that voted for it, over one half.
    A secret that is given twice is reported twice; NULL and empty texts have none.
    """
    plain = _with_candidates(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), votes)
    return plain.select("doc_id", F.posexplode("_found").alias("nth", "c")).where("c.score > 0.5") \
        .select("doc_id", "nth", F.col("c.value").alias("secret"), "c.before", "c.score")


def redact_secrets(docs: DataFrame, votes: str) -> DataFrame:
    """Replace every secret in ``text`` by a mark; all rows and all other columns stay, whatever their names.

    ``n_chars``, where given, becomes the new length of changed texts.
    """
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text"))
    clean = _with_candidates(whole, votes).withColumn("_clean", F.expr(f"""
        CASE WHEN exists(_found, c -> c.score > 0.5) THEN array_join(transform(_between, (part, i) ->
          concat(part, coalesce(get(transform(_found, c -> if(c.score > 0.5, '{MARK}', c.value)), i), ''))), '') END"""))
    new = {"text": F.coalesce("_clean", "text"), "n_chars": F.coalesce(F.length("_clean"), F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return clean.select(*(
        (new[c].cast(docs.schema[c].dataType) if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns))
