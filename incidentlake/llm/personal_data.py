"""Personal data in texts: generators propose spans, boosted trees choose among them.

E-mail addresses, IP addresses, card and phone numbers in their plain written
form are always found.  Wider patterns propose spans in other forms (addresses
with "(at)", numbers without a country code, cards of other lengths); these may
overlap.  Boosted trees rate each by its format and the words around it, and it
is kept where the rating passes its kind's threshold, chosen on examples that
the trees did not see.  The examples are sentences made up from leads and forms.

All work on documents is done by Spark's own functions; the fitted trees become
a SQL expression.  Positions count code points from 0; ends are exclusive.  Null
and empty texts have no spans, and equal texts have equal spans.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.llm.expressions import running_sums

KINDS = ("email", "ip", "card", "phone")

#: Plain forms.  Possessive repeats and the checks before a match keep the search linear in long runs.
PLAIN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wider forms: an at sign or dots in brackets, IPv6, other groupings of digits.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[{]at[)\]}]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[{]dot[)\]}]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){3,7}:?[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z.,-])[0-9]{4}(?:[ ./-]?[0-9]{2,6}){2,4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,4}){2,4}(?![0-9A-Za-z])",
}
#: A text without this has no match of the wide and plain forms.
_NEEDS = {"email": r"[@\]})]", "ip": r"[0-9A-Fa-f][.:][0-9A-Fa-f]", "card": r"[0-9]", "phone": r"[0-9]"}
#: Words before a span that speak for each kind, and against all.
_HINTS = ("mail|contact|write|address", "ip|host|server|client|addr", "card|visa|credit|debit|paid|charge", "phone|tel|call|fax|mobile|cell|whatsapp",
          "order|invoice|version|isbn|part|serial|ref|sku|build|no|nr|page|between|score|id|date|since")
AROUND = 24


def _digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _luhn(text: str) -> str:
    """Whether ``text`` has 2 to 19 digits that pass the Luhn check."""
    digit = f"try_cast(substring(reverse({_digits(text)}), i, 1) as int)"
    return (f"(length({_digits(text)}) between 2 and 19 and aggregate(sequence(1, length({_digits(text)})), 0, (s, i) -> s + coalesce(if(i % 2 = 1, {digit}, "
            f"2 * {digit} - if({digit} > 4, 9, 0)), 1)) % 10 = 0)")


_VALID = {
    "email": "true",
    "ip": "forall(split(m.text, '[.]'), p -> length(ltrim('0', p)) <= 3 and try_cast(right(p, 3) as int) <= 255)",
    "card": f"length({_digits('m.text')}) between 16 and 19 and {_luhn('m.text')}",
    "phone": f"length({_digits('m.text')}) between 8 and 15",
}


def matches(text: str, pattern: str, kind: str) -> Column:
    """Leftmost matches that do not overlap, as array<struct<kind, start, end, text>>.

    The lengths of the matches and of the gaps between them give the positions.
    """
    kinds = "array<struct<kind:string,start:int,end:int,text:string>>"
    column, hit = F.col(text), lambda p: p["1"]
    pairs = F.arrays_zip(F.split(column, pattern, -1).alias("0"), F.regexp_extract_all(column, F.lit(pattern), F.lit(0)).alias("1"))

    def placed(pairs: Column) -> Column:
        before = running_sums(F.transform(pairs, lambda p: F.length(p["0"]) + F.coalesce(F.length(hit(p)), F.lit(0))))
        found = F.zip_with(pairs, F.slice(before, 1, F.size(pairs)), lambda p, at: F.struct(
            F.lit(kind).alias("kind"), (at + F.length(p["0"])).cast("int").alias("start"),
            (at + F.length(p["0"]) + F.length(hit(p))).cast("int").alias("end"), hit(p).alias("text")))
        return F.filter(found, lambda m: m["text"].isNotNull())

    bound = F.transform(F.array(pairs), placed)[0]  # the patterns run once
    return F.when(column.rlike(_NEEDS[kind]), bound.cast(kinds)).otherwise(F.array().cast(kinds))


def _features(text: str) -> str:
    """Format and context of a candidate ``m`` in ``text``, as SQL for array<double>."""
    before = f"lower(substring({text}, greatest(1, m.start + 1 - {AROUND}), least(m.start, {AROUND})))"
    near = f"substring({text}, m.end + 1, 1)"
    flags = [f"m.kind = '{k}'" for k in KINDS] + [f"{before} rlike '(^|[^a-z])({h})[^a-z]*([a-z]+[^a-z]+){{0,2}}$'" for h in _HINTS]
    flags += [_luhn("m.text"), f"{near} rlike '[0-9A-Za-z%]'", "m.text rlike '^[(]|[)]'", "m.text rlike '[/.]'", "m.text rlike '[.] '", "m.text rlike '[A-Za-z]$'"]
    numbers = [f"length({_digits('m.text')})", "length(m.text)", "size(split(m.text, '[^0-9A-Za-z]+', -1))",
               "length(regexp_extract(m.text, '[0-9]+$', 0))"]
    return "array(" + ", ".join([f"cast({x} as double)" for x in flags + numbers]) + ")"


def candidates(text: str) -> Column:
    """Spans proposed by the wide patterns with their features; they may overlap."""
    return F.concat(*(matches(text, WIDE[k], k) for k in KINDS))


#: Words that lead to a span in made-up examples: to personal data, and to other things.
LEADS = {
    "email": (("mail", "contact:", "write to", "see", "my address is", "questions to", "send it to", "reply:", "or ask"), ("the shop", "we met", "ratio", "sold", "open", "it was", "about", "they sat", "priced")),
    "ip": (("client ip", "host", "from server", "addr:", "ip address", "the client", "connected to server", "on host", "ip:"), ("at", "ratio of", "since", "the score", "between", "on page", "timed", "date", "lasted")),
    "card": (("card", "paid by visa", "credit card:", "charge it to", "my card is", "debit card", "card number", "visa:", "charge"), ("serial", "of the", "id", "build", "it was", "they had", "ref", "and with", "version")),
    "phone": (("please call me at", "tel:", "my phone is", "fax", "mobile number", "or on whatsapp:", "phone no.", "cell:", "call us on", "the fax is", "tel. no.", "call"),
              ("of the and", "order", "a total of", "see isbn", "people and", "scores between", "ref", "invoice no.", "the part", "with the", "serial", "page")),
}
#: Forms of the span, where # stands for a digit: those of personal data, and those that never are.
FORMS = {
    "email": (("ann##(at)example.org", "joe(at)example.org", "bob.## [at] example [dot] com", "joe##@example (dot) net", "anna.lee [at] example.com", "x_##{at}mail-##.de"), ("(at) noon. open", "{at} noon. then ## left", "## @ ##.# percent", "### @ #.## each")),
    "ip": (("20##:db#:#:#:#:#:#:#", "fe80::##:#a##:b#:c###", "2a0#:#:##:#:#:#:a#:#"), ("##:##:##:##", "#:#:#:#")),
    "card": (("####.####.####.####", "#### ###### #####", "####/####/####/####"), ("################", "#### #### ####", "####.##.##.##")),
    "phone": (("(###) ###-####", "###-###-####", "### ### ####", "0## #### ####", "0### ### ###", "###.###.####"), ("###-##-###-####", "20##-##-## ##-##-##", "## - ## - ##", "##/##/####")),
}


def examples(spark: SparkSession, repeats: int = 24) -> DataFrame:
    """(kind, label, features, tuning): wide candidates in made-up sentences.

    Every third lead is kept for choosing thresholds, so the trees have seen none of those sentences.
    Personal forms count as personal after personal leads only; e-mail and IPv6 addresses always do.  A span proposed as
    another kind than it is counts as none.
    """
    rows = [(kind, int(form < 1 and (lead < 1 or kind in ("email", "ip"))), n % 3 == 2, f"{words} {span}")
            for kind in KINDS for lead in (0, 1) for n, words in enumerate(LEADS[kind][lead]) for form in (0, 1) if form <= lead for span in FORMS[kind][form]]
    table = ", ".join(f"('{kind}', {label}, {tuning}, '{sentence}')" for kind, label, tuning, sentence in rows)
    sentences = spark.sql(f"select * from values {table} as t(kind, label, tuning, form)").selectExpr("*", f"explode(sequence(1, {repeats})) as id").selectExpr(
        "kind", "label", "tuning", "id",
        "array_join(transform(split(form, ''), (c, i) -> if(c = '#', cast(pmod(xxhash64(form, id, i), 10) as string), c)), '') as said")
    # Card numbers end in their check digit; so do half of the other numbers, so that the words before them matter.
    checked = f"concat(left(said, length(said) - 1), filter(transform(sequence(0, 9), d -> cast(d as string)), d -> {_luhn('concat(left(said, length(said) - 1), d)')})[0])"
    sentences = sentences.withColumn("said", F.expr(f"if(kind = 'card' and (label = 1 or id % 2 = 0), coalesce({checked}, said), said)")).selectExpr(
        "kind", "label", "tuning", "concat(array('', 'so ', 'and then: ')[id % 3], said, array('', '.', ' tonight', ' and more')[id % 4]) as text")
    found = sentences.repartition(4).select("kind", "label", "tuning", "text", F.explode(candidates("text")).alias("m"))
    return found.selectExpr("m.kind as kind", f"cast(label = 1 and m.kind = kind and (kind <> 'card' or {_luhn('m.text')}) as double) as label", f"{_features('text')} as features", "tuning")


def _tree(node) -> str:
    """A fitted tree as SQL over the candidate's ``features`` array ``x``."""
    if node.subtreeDepth() == 0:
        return f"{float(node.prediction())!r}D"
    split = node.split()
    return f"if(x[{split.featureIndex()}] <= {float(split.threshold())!r}D, {_tree(node.leftChild())}, {_tree(node.rightChild())})"


def rating(model: GBTClassificationModel) -> str:
    """The model's probability as SQL over ``x``."""
    total = " + ".join(f"{float(w)!r}D * {_tree(t._java_obj.rootNode())}" for w, t in zip(model.treeWeights, model.trees))
    return f"1 / (1 + exp(-2 * ({total})))"


def fit_selector(spark: SparkSession, precision: float = 0.98) -> tuple[str, dict[str, float]]:
    """Rating as SQL, and for each kind a threshold halfway below the last rating with ``precision`` on sentences that the trees have not seen (2.0, never reached, if there is none)."""
    rows = examples(spark).withColumnRenamed("features", "x").withColumn("features", array_to_vector("x")).cache()
    model = GBTClassifier(labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where("not tuning"))
    rated = rows.where("tuning").selectExpr("kind", "label", f"{rating(model)} as p").collect()  # by the same sums as later on, so that ties stay ties
    rows.unpersist()
    thresholds = {}
    for kind in KINDS:
        own = sorted(((r["p"], r["label"]) for r in rated if r["kind"] == kind), reverse=True)
        thresholds[kind], right = 2.0, 0.0
        for n, (p, label) in enumerate(own, 1):
            right += label
            below = own[n][0] if n < len(own) else 0.0
            if below < p and right / n >= precision:
                thresholds[kind] = max((p + below) / 2, 0.5)
    return rating(model), thresholds


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``plain`` and ``spans``: array<struct<kind, start, end, text>> by kind and start.

    ``plain`` holds the plain forms; ``spans`` also those that the trees chose.
    A chosen span overlaps no plain one, and of several the first is kept.
    Columns of these names are replaced.
    """
    rate, thresholds = fit_selector(documents.sparkSession)
    limit = "case m.kind " + " ".join(f"when '{k}' then {t!r}D" for k, t in thresholds.items()) + " end"
    others = [c for c in documents.columns if c not in ("plain", "spans")]
    found = documents.select(*others, *(matches("text", PLAIN[k], k).alias(f"_{k}") for k in KINDS), candidates("text").alias("_wide"))
    plain = ", ".join(f"filter(_{k}, m -> {_VALID[k]})" for k in KINDS)
    found = found.selectExpr(*(f"`{c}`" for c in others), f"coalesce(concat({plain}), cast(array() as array<struct<kind:string,start:int,end:int,text:string>>)) as plain", "_wide")
    apart = "not exists({0}, b -> b.start < m.end and m.start < b.end)"
    found = found.selectExpr(
        *(f"`{c}`" for c in others), "plain",
        f"""filter(coalesce(_wide, plain), m -> {apart.format('plain')}
              and element_at(transform(array({_features('text')}), x -> {rate}), 1) >= {limit}) as _chosen""")
    chosen = f"aggregate(array_sort(_chosen, (a, b) -> a.start - b.start), slice(_chosen, 1, 0), (s, m) -> if({apart.format('s')}, array_append(s, m), s))"
    order = "array_position(array('email', 'ip', 'card', 'phone'), {0}.kind)"
    return found.selectExpr(
        *(f"`{c}`" for c in others), "plain",
        f"""if(size(_chosen) = 0, plain, array_sort(concat(plain, {chosen}), (a, b) -> case when a.kind = b.kind then a.start - b.start
              else cast({order.format('a')} - {order.format('b')} as int) end)) as spans""")


def redact(documents: DataFrame) -> DataFrame:
    """Put ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of each of ``spans``; of overlapping ones the union, named by the first."""
    columns = [f"`{c}`" for c in documents.columns if c not in ("text", "plain", "spans")]
    return documents.selectExpr(*columns, """
        if(coalesce(size(spans), 0) <= 0, text, aggregate(
            array_sort(spans, (a, b) -> if(a.start = b.start, b.end - a.end, a.start - b.start)),
            named_struct('at', 0, 'out', ''),
            (s, m) -> named_struct(
              'at', greatest(s.at, m.end),
              'out', if(m.start < s.at, s.out, concat(s.out, substring(text, s.at + 1, m.start - s.at), '[', upper(m.kind), ']'))),
            s -> concat(s.out, substring(text, s.at + 1)))) as text""")
