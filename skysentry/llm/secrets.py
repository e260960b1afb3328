"""Find leaked credentials in texts and drop false positives with a random forest.

Candidates are values assigned to a credential's name, whatever they look like, keys of known formats,
and other long tokens with a digit. Each is described by its length, how its characters
alternate between kinds, how much of it common letter pairs cover (words score high, random keys
low), the path of its document, and the words next to it. A forest trained on labelled findings
turns these into the probability that the candidate is a real secret.

Everything runs as SQL functions and Spark's own forest. Only texts with a candidate are split into
words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysentry.session import stored

_NAMES = r"(?i:pass(?:word|wd|phrase)?|secret|token|api[_-]?key|auth|credential|private|bearer|pwd)"
#: Words that announce a credential when they stand before it.
_ANNOUNCES = _NAMES + r"\W*$"
#: Formats whose look alone settles the verdict: cloud key ids, code-host tokens, payment keys.
_FORMATS = r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|xox[abp]-[A-Za-z0-9-]{10,})"
_CERTAIN = f"^{_FORMATS}$"
_GIVEN = _NAMES + r"[\"']?\s{0,8}[=:]{1,2}\s{0,8}"
#: What is assigned to such a word: up to the closing quote, or else to the next blank. The first line only saves time.
_ASSIGNED = (
    r"(?<=[=:\s\"'])(?=[^\s\"'])(?<=[=:]\s{0,8}[\"']?)"
    rf"(?:(?<={_GIVEN}\")(?:[^\"\\\r\n]++|\\.)++(?=\")|(?<={_GIVEN}')(?:[^'\\\r\n]++|\\.)++(?=')|(?<={_GIVEN}[\"']?)\S++)"
)
#: At least 16 characters of keys and hashes, with a digit among them.
_LONG = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_=-]{0,40}[0-9])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])"
CANDIDATE = f"{_ASSIGNED}|(?<![A-Za-z0-9]){_FORMATS}(?![A-Za-z0-9])|{_LONG}"
#: Common letter pairs of European languages.
_PAIRS = "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur"
#: Names of types and values that stand where a credential might, with what may follow them in code.
_TYPES = r"(?i)^(?:optional\W|const )?(?:str|string|text|u?int(?:eger)?|long|float|bool(?:ean)?|bytes?|char|varchar|object|any|none|null|nil|undefined|true|false|required|optional)(?:\W.*)?$"
#: Placeholders: bracketed or variable names, repeated signs, and "your ... here".
_BLANKS = r"(?i)^(?:[<{\[%$].*[>}\])]s?|[$%]\w+|([x*.#_-])\1+|<?your[_ -].*)\W?$"
#: Calls, attributes and subscripts.
_CODE = r"^[A-Za-z_][A-Za-z_.]*(?:[(\[].*|\.[a-z_]+)$"
FEATURES = [
    "length", "digits", "capitals", "changes", "covered", "distinct", "signs", "type_name", "blank", "code", "known_format",
    "announced", "assigned", "password", "equals", "quoted", "spaced", "in_test_path", "depth", "before_length", "after_length",
]


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, place, finding, before, after, path) of every candidate; null and empty texts have none.

    ``before`` and ``after`` are up to 32 characters of text on either side.
    """
    texts = documents.select("doc_id", "text", F.col(path).cast("string").alias("path")).filter(F.col("text").rlike(CANDIDATE))
    # Splitting at the candidates gives the text between them, however long it is.
    rows = texts.select("doc_id", "path", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split("text", CANDIDATE, -1).alias("between"))
    near = F.transform("between", lambda t: F.named_struct(F.lit("end"), F.right(t, F.lit(32)), F.lit("start"), F.left(t, F.lit(32))))
    rows = rows.select("doc_id", "path", near.alias("near"), F.posexplode("found").alias("place", "finding"))
    return rows.select("doc_id", "place", "finding", F.col("near")[F.col("place")]["end"].alias("before"), F.col("near")[F.col("place") + 1]["start"].alias("after"), "path")


def _kept(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, "")).cast("double")


def described(findings: DataFrame) -> DataFrame:
    """``findings`` with the numeric features of the forest; missing neighbours and paths are empty."""
    text, before, after = F.col("finding"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    where = F.coalesce("path", F.lit(""))
    length = F.char_length(text).cast("double")
    return findings.withColumns({
        "length": length,
        "digits": _kept(text, "[^0-9]") / length,
        "capitals": _kept(text, "[^A-Z]") / length,
        "changes": F.size(F.regexp_extract_all(text, F.lit("[a-z]+|[A-Z]+|[0-9]+"), F.lit(0))) / length,
        "covered": 1 - _kept(F.lower(text), "|".join(_PAIRS.split())) / length,
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / length,
        "announced": F.regexp_like(F.regexp_replace(before, r"[\s=:\"']+$", ""), F.lit(_ANNOUNCES)).cast("double"),
        "assigned": F.regexp_like(before, F.lit(r"[=:]\s*[\"']?$")).cast("double"),
        "signs": _kept(text, r"[\p{L}\p{N}]") / length,
        "type_name": text.rlike(_TYPES).cast("double"),
        "blank": text.rlike(_BLANKS).cast("double"),
        "code": text.rlike(_CODE).cast("double"),
        "known_format": text.rlike(_CERTAIN).cast("double"),
        "password": before.rlike(r"(?i)(?:pass(?:word|wd|phrase)?|pwd)[\s=:\"']*$").cast("double"),
        "equals": before.rlike(r"=\s*[\"']?$").cast("double"),
        "quoted": before.rlike("[\"']$").cast("double"),
        "spaced": before.rlike(r"\s[\"']?$").cast("double"),
        "in_test_path": F.regexp_like(where, F.lit("(?i)test|example|sample|mock|doc")).cast("double"),
        "depth": F.size(F.split(where, "/")).cast("double"),
        "before_length": F.char_length(F.regexp_extract(before, r"(\S*)\s*$", 1)).cast("double"),
        "after_length": F.char_length(F.regexp_extract(after, r"^\s*(\S*)", 1)).cast("double"),
    })


def _pick(salt: str, values: list[str]) -> Column:
    """One of ``values`` for each row, by a hash of its id."""
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))


def _size(salt: str, least: int, most: int) -> Column:
    return (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(most - least + 1)) + least).cast("int")


def _word(salt: str) -> Column:
    """A made-up word of common letter pairs, most with a letter more."""
    pairs = F.array(*map(F.lit, _PAIRS.split()))
    chosen = F.transform(F.sequence(F.lit(1), _size(salt, 1, 5)), lambda k: F.element_at(pairs, (F.pmod(F.xxhash64("id", k, F.lit(salt)), F.size(pairs)) + 1).cast("int")))
    return F.concat(_pick(salt + "first", ["", "b", "f", "g", "p", "v", "w"]), F.array_join(chosen, ""), _pick(salt + "last", ["", "s", "y", "d", "r"]))


def example_findings(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Labelled findings to train on where no reviewed ones exist: ``label`` is 1 for secrets, 0 for others.

    Both kinds stand in the same places of code, settings and prose. Secrets are keys, passwords,
    phrases and numbers; the others are type names, placeholders, code, words of prose, file hashes,
    dates and card or order numbers. All are made up from hashes of row numbers and
    lie in one partition, so that reruns train the same forest.
    """
    digest, other = F.sha2(F.concat(F.lit("key"), F.col("id")), 256), F.sha2(F.concat(F.lit("more"), F.col("id")), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    number = F.regexp_replace(F.concat(digest, other), "[a-f]", "")
    passwords = ["password", "PASSWORD", "db_passwd", "pwd", "Passphrase", "user.password", "passwd"]
    others = ["token", "secret", "API_KEY", "api-key", "auth", "client_secret", "TOKEN", "credential", "private", "access_token", "the secret", "A token"]
    names = passwords + others
    tight, open_, quoted = ["=", " = ", ":"], [": ", ":  "], ['="', " = \"", ": \"", "='", '": "', " = '"]
    types = ["str", "str,", "string)", "String", "string;", "int", "bytes,", "bool", "text", "None", "null,", "true", "false", "Optional[str]", "varchar(64)", "char*", "object", "str)"]
    blanks = ["<password>", "${TOKEN}", "********", "xxxxxxxx", "{{secret}}", "%s", "your_api_key_here", "<your-token>", "$PASSWORD", "[REDACTED]", "...", "{token}", "%(password)s"]
    calls = F.concat(_pick("object", ["self.", "os.", "get_", "request.", "config.", ""]), _word("call"), _pick("call", ["()", "(user)", '["KEY"]', ".value", ".get('x')", "();", "(),", "[0]"]))
    lead = ["commit ", "sha256:", "md5 ", "etag=", "file ", "see ", "id ", "checksum: ", "rev = ", "card ", "order ", "call ", "and ", "version=", ""]
    kinds = [
        (1, names, tight + open_ + quoted, F.left(F.concat(digest, other), _size("hex", 16, 72))),
        (1, names, tight + open_ + quoted, F.left(mixed, _size("key", 12, 43))),
        (1, names, tight + open_ + quoted, F.concat(F.left(mixed, _size("a", 3, 8)), _pick("sign", list("!&#@$%*-_.?")), F.right(mixed, _size("b", 2, 7)))),
        (1, names, tight + open_ + quoted, F.concat(_word("name"), F.left(number, _size("digits", 1, 4)))),
        (1, names, tight + quoted, F.left(number, _size("pin", 4, 9))),
        (1, names, tight + quoted, F.translate(F.left(digest, _size("letters", 3, 24)), "0123456789", "qzwxjkvpyg")),
        (1, names, quoted, F.concat(_pick("one", ["my ", "the ", "A ", "two ", ""]), _pick("two", ["red", "old", "new", "sun", "big"]), _pick("gap", [" ", " \\\" ", ", ", "! "]), _word("three"))),
        (1, passwords, tight + open_, F.left(F.translate(digest, "0123456789", "qzwxjkvpyg"), _size("short", 1, 2))),
        (1, lead + names, [" ", "=", ": "], F.concat(F.lit("AKIA"), F.upper(F.left(F.translate(digest, "0189", "QZWX"), F.lit(16))))),
        (1, lead + names, [" ", "=", ": "], F.concat(_pick("host", ["ghp_", "gho_", "sk_live_", "xoxb-"]), F.left(F.concat(digest, other), F.lit(40)))),
        (0, names, open_ + tight, _pick("type", types)),
        (0, names, open_ + tight + quoted, _pick("blank", blanks)),
        (0, names, open_ + tight, calls),
        (0, others, open_, F.concat(_word("prose"), _pick("stop", ["", "", "", ",", ".", ")"]))),
        (0, others, open_, F.concat(F.initcap(_word("title")), _pick("stop", ["", "", ","]))),
        (0, lead, ["", " "], F.left(F.concat(digest, other), _size("file", 16, 64))),
        (0, lead, ["", " "], F.left(number, _size("card", 16, 19))),
        (0, lead, ["", " "], F.concat_ws("-", _word("x"), _word("y"), F.left(number, _size("year", 4, 8)), _word("z"))),
        (0, lead, ["", " ", '"'], F.left(mixed, _size("blob", 16, 43))),
    ]
    chosen = lambda values: F.element_at(F.array(*values), (F.pmod("id", F.lit(len(kinds))) + 1).cast("int"))
    before = chosen([F.concat(_pick("said", ["", "the ", "(user, ", "\n", "export ", "\"", "  ", "with a "]), _pick(f"n{k}", n), _pick(f"s{k}", s)) for k, (_, n, s, _) in enumerate(kinds)])
    rows = spark.range(0, count, 1, 1).select("id", before.alias("before"), chosen([v for *_, v in kinds]).alias("finding"), chosen([F.lit(float(label)) for label, *_ in kinds]).alias("label"))
    closing = F.when(F.col("before").endswith('"'), '"').when(F.col("before").endswith("'"), "'").otherwise("")
    after = F.concat(closing, _pick("after", ["", " ", "\n", " and then", " works", ";", ", next"]))
    path = _pick("path", ["", "web", "src/main/app", "src/tests/unit", "docs/guide", "a/b"])
    return rows.select(F.col("id").alias("doc_id"), F.lit(0).alias("place"), "finding", F.right("before", F.lit(32)).alias("before"), after.alias("after"), path.alias("path"), "label")


def train_forest(labelled: DataFrame, most: int = 20_000, trees: int = 30) -> PipelineModel | None:
    """A forest from about ``most`` labelled findings, or None without both labels."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = {label: min(1.0, most / 2 / n) for label, n in counts.items()}
    sample = labelled.sampleBy("label", share, seed=5)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=5, labelCol="label", featuresCol="described")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="described"), forest]).fit(sample)


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate with its ``probability`` and whether it ``is_secret``.

    ``labelled`` holds reviewed findings (columns as ``candidates`` returns them, and ``label``, 1 or
    0); by default ``example_findings`` train the forest. Returns doc_id, place (number of the
    candidate in its text), finding, probability, is_secret. Without both labels, known formats are
    secrets and nothing else is.
    """
    found = described(candidates(documents))
    model = train_forest(stored(described(labelled if labelled is not None else example_findings(documents.sparkSession)), "labelled-findings"))
    columns = ["doc_id", "place", "finding"]
    if model is None:
        judged = found.select(*columns, F.col("known_format").alias("probability"))
    else:
        judged = model.transform(found).select(*columns, vector_to_array("probability")[1].alias("probability"))
    return judged.withColumn("is_secret", F.col("probability") >= threshold)


def without_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every found secret replaced by ``mark`` (and n_chars, if there, made right).

    A secret of 16 characters or more goes wherever it stands in its text, a shorter one only where
    it was found, since it may be a common word. Documents without an id are masked too; further
    columns may have any name.
    """
    secrets = scan_secrets(documents).filter("is_secret").groupBy("doc_id").agg(F.collect_set(F.struct("place", "finding")).alias("secrets"))
    rows = documents.select(F.struct("*").alias("document"))
    text, none = F.col("document.text"), F.col("secrets").isNull()
    joined = rows.join(secrets, F.col("document.doc_id").eqNullSafe(secrets["doc_id"]), "left")
    joined = joined.withColumn("found", F.when(~none, F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)))).withColumn("between", F.when(~none, F.split(text, CANDIDATE, -1)))

    def masked(part: Column, place: Column) -> Column:
        value = F.get("found", place)
        secret = F.exists("secrets", lambda s: (s["place"] == place) & (s["finding"] == value))
        return F.concat(part, F.when(secret, F.lit(mark)).otherwise(F.coalesce(value, F.lit(""))))

    long = F.filter(F.col("secrets")["finding"], lambda secret: F.char_length(secret) >= 16)
    clean = F.aggregate(long, F.array_join(F.transform("between", masked), ""), lambda text, secret: F.replace(text, secret, F.lit(mark)))
    joined = joined.select("document", F.when(none, text).otherwise(clean).alias("clean"), none.alias("same"))
    changed = F.col("document").withField("text", F.col("clean"))
    if "n_chars" in documents.columns:
        length = F.when(F.col("same"), F.col("document.n_chars")).otherwise(F.char_length("clean"))
        changed = changed.withField("n_chars", length.cast(documents.schema["n_chars"].dataType))
    return joined.select(changed.alias("document")).select("document.*")
