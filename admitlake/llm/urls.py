"""Filters web addresses by explicit rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path. It learns
from a small table of labelled addresses. Give it your own; the one built here from words of
common topics is a start, and finds little junk on topics that it doesn't name.

Everything runs as DataFrame functions and Spark ML in the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import checkpointed, read_table, row_and, with_results

ALLOW, BLOCK = "allow", "block"
PAGE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Words that names of junk and of ordinary sites are made of, by topic.
BLOCKED_TOPICS = {
    "gambling": "casino poker slots roulette blackjack betting jackpot bingo lottery sportsbook",
    "adult": "adult porn sex xxx escort nude erotic webcam fetish hookup",
    "pills": "viagra cialis pharmacy pills meds steroids xanax slimming painkillers botox",
    "money": "loans payday forex crypto bitcoin cash income profit credit riches",
    "copies": "replica rolex handbags outlet sneakers designer luxury watches sunglasses gucci",
    "pirated": "crack keygen warez torrent serial nulled cheats hacks cracked unlocker",
    "adverts": "ads adserver popup banner tracker clicks affiliate spam backlinks linkfarm",
    "fraud": "prize giveaway giftcard winner reward claim survey voucher sweepstakes inheritance",
}
ALLOWED_TOPICS = {
    "learning": "school university college library science physics history language research academy",
    "public": "council government ministry police court election embassy parliament county archive",
    "news": "news times herald journal gazette radio weather magazine letters tribune",
    "nature": "forest river ocean mountain birds farm climate gardens energy water",
    "food": "kitchen recipes bakery restaurant coffee cheese vineyard cooking market tea",
    "health": "hospital clinic dentist nursing therapy medicine surgery wellbeing hospice doctors",
    "sport": "football tennis cycling running rugby swimming sailing chess cricket athletics",
    "arts": "museum theatre music film photography gallery orchestra poetry opera dance",
    "computing": "software docs code data project forum wiki cloud systems network",
    "travel": "hotel airport trains maps tours hostel island camping ferry guide",
    "people": "smith garcia mueller rossi dubois kowalski andersen moreau fischer novak",
    "trade": "bank insurance plumber builders furniture printing logistics steel textiles law",
}
# What such names are joined with. Ordinary sites use some of the lures, too.
BLOCKED_LURES = "best cheap free buy win hot live online bonus deals 24 365 vip top now club x big lucky easy".split()
ALLOWED_EXTRAS = "city national my the old new north green open first local daily centre group best online free live club 24".split()
EXTRAS_PER_WORD = 5
# Both kinds of names come with the same addresses, so that only the names tell the labels apart.
URL_FORMS = [
    "https://{}.com/",
    "http://www.{}.net/index.html",
    "https://{}.org/about/contact",
    "https://blog.{}.info/2021/03/17/notes",
    "https://{}.co.uk/articles/1204",
    "https://m.{}.de/page/7?from=start",
]
FORMS_PER_NAME = 3
# An address without a rule is blocked if the model gives it more than this chance of being junk. With this
# cut it blocks about 5 % of ordinary addresses whose whole topic was left out of training.
BLOCK_ABOVE = 0.6
# Share of addresses that are taken to be junk where the name says nothing.
BLOCKED_SHARE = 0.1
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 17
# Training sees at most this many labelled addresses, chosen by a hash of the address.
MAX_TRAINING_ROWS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty without `://`."""
    parts = "://([^/?#]*)([^?#]*)"
    host = F.translate(F.coalesce(F.regexp_extract(url, parts, 1), F.lit("")), ascii_uppercase, ascii_lowercase)
    return host, F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host followed by the start of a path. It fits its host and all subdomains.
    """

    def fits(rule: str) -> Column:
        of_host, slash, of_path = rule.partition("/")
        return ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(slash + of_path)

    longest_first = sorted(rules, key=lambda r: (-len(r), -len(r.partition("/")[0]), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a prefix; marks at both ends."""

    def of(mark: str, text: Column) -> list[Column]:
        whole = F.concat(F.lit("^"), text, F.lit("$"))
        # A look-ahead takes up no text, so it finds a gram at every character in one pass.
        found = [F.regexp_extract_all(whole, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAM_SIZES]
        return [F.transform(each, lambda gram: F.concat(F.lit(mark), gram)) for each in found]

    return F.concat(*of("h", host), *of("p", path))


def train_url_model(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel | None:
    """Fits the model on columns `url` and `blocked` (boolean); None if there is only one kind of label.

    Rows with a null label are left out. A table longer than `max_rows` is sampled by a hash
    of the address, so the choice is the same in every run.
    """
    host, path = host_and_path(F.col("url"))
    sample = labelled.where(F.col("blocked").isNotNull()).select("url", "blocked").distinct()
    sample = sample.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_rows)
    sample = checkpointed(sample.select(F.col("blocked").cast("double").alias("label"), grams(host, path).alias("grams")))
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("label") == 1, BLOCKED_SHARE / counts[1.0]).otherwise((1 - BLOCKED_SHARE) / counts[0.0])
    sample = sample.withColumn("weight", share * sum(counts.values()))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(maxIter=50, regParam=1e-3, standardization=False, weightCol="weight")
    return PipelineModel([hashing, regression.fit(hashing.transform(sample))])


def site_names(words: list[str], extras: list[str]) -> list[str]:
    """Each word alone, beside its neighbour, and joined with some of the extras, which take turns."""
    names = []
    for i, word in enumerate(words):
        names += [word, f"{word}-{words[i - 1]}"]
        for k in range(EXTRAS_PER_WORD):
            extra, hyphen = extras[(i * EXTRAS_PER_WORD + k) % len(extras)], "-" if k % 2 else ""
            names += [f"{extra}{hyphen}{word}", f"{word}{hyphen}{extra}"]
    return names


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A table of addresses for `train_url_model` where there is no better one: `url`, `blocked`, `topic` and `name`.

    Names are built from the words of each topic. They stand as hosts, and as paths on ordinary hosts.
    """
    kinds = [(BLOCKED_TOPICS, BLOCKED_LURES, True), (ALLOWED_TOPICS, ALLOWED_EXTRAS, False)]
    named = [(name, blocked, topic) for topics, extras, blocked in kinds for topic, words in topics.items() for name in site_names(words.split(), extras)]
    hosts = [word for words in ALLOWED_TOPICS.values() for word in words.split()]
    rows = []
    for i, (name, blocked, topic) in enumerate(named):
        forms = [URL_FORMS[(i + k) % len(URL_FORMS)] for k in range(FORMS_PER_NAME)]
        own_topic = ALLOWED_TOPICS.get(topic, "").split()
        # Where the topic has hosts of its own, the path stands on one of them.
        host = (own_topic or hosts)[i % len(own_topic or hosts)]
        rows += [(url, blocked, topic, name) for url in (*(form.format(name) for form in forms), f"https://{host}.org/{name}/{i}")]
    return spark.createDataFrame(rows, "url string, blocked boolean, topic string, name string")


def filter_urls(urls: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """Adds host, path, `rule`, `verdict` (allow or block) and `block_score` to rows with a `url`.

    The verdict is that of the longest fitting rule, else of the model that `labelled` (url,
    blocked) trains. If all labels are alike there is
    nothing to learn and addresses without a rule get that label, or allow if there is none.
    Null and malformed addresses have an empty host and path. An empty table stays empty, and
    input columns of the added names are replaced.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    judged = row_and(urls, url=F.col("url").cast("string"), host=host, path=path)
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = judged.withColumn("verdict", verdicts)
    model = train_url_model(labelled)
    if model is None:
        only = labelled.where(F.col("blocked").isNotNull()).select("blocked").first()
        judged = judged.withColumn("block_score", F.lit(float(bool(only and only[0]))))
    else:
        scored = model.transform(judged.withColumn("grams", grams(F.col("host"), F.col("path"))))
        judged = scored.withColumn("block_score", vector_to_array("probability")[1])
    by_model = F.when(F.col("block_score") > BLOCK_ABOVE, BLOCK).otherwise(ALLOW)
    judged = judged.withColumn("verdict", F.coalesce("verdict", by_model))
    return with_results(judged, ["host", "path", "rule", "verdict", "block_score"])


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page address with its host, path, fitting rule and verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict", "block_score")
