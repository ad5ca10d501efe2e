"""Personal data replaced by believable surrogates.

Every detected entity gets a replacement of its own kind: an address for an address, a
female Cyrillic given name for one, digits for digits in the same format. Replacements
follow from a secret key, so an entity has the same surrogate wherever it occurs, and texts
keep saying who is who. All different entities are checked against each other: where two
would share a surrogate, or a surrogate is itself an entity of the texts, one is drawn anew.

Only DataFrame functions are used; texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common given names by script and gender, and surnames by script.
NAMES = {
    "latin_female": (
        "Abigail Alejandra Alexandra Alice Alicia Amanda Amelia Amy Ana Andrea Angela Anja Anna Anne Antonia Ashley Barbara Beatriz "
        "Brigitte Camille Carla Carmen Carol Caroline Catherine Charlotte Chloe Christine Claire Clara Claudia Cristina Daniela "
        "Deborah Diana Donna Dorothy Elena Elisabeth Elizabeth Ella Emily Emma Esther Eva Evelyn Franziska Gabriela Grace Hannah "
        "Hannelore Heather Heike Helen Helena Ines Inge Isabel Isabella Isabelle Jacqueline Jane Janet Jennifer Jessica Joan Johanna "
        "Judith Julia Julie Karen Katharina Katherine Kathleen Kelly Kimberly Laura Lea Lena Leonie Linda Lisa Louise Lucia Lucy Manon "
        "Margaret Maria Marie Martha Martina Mary Megan Melissa Mia Michelle Monica Monika Nadine Nancy Natalie Nathalie Nicole Nora "
        "Olivia Pamela Patricia Paula Petra Rachel Raquel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia "
        "Sofia Sophia Sophie Stephanie Susan Susanne Teresa Theresa Ursula Valentina Valerie Vanessa Virginie Wendy Yolanda Zoe"
    ),
    "latin_male": (
        "Aaron Adam Alain Alan Albert Alejandro Alexander Alfred Andreas Andrew Andrés Anthony Antoine Antonio Arthur Benjamin Bernd "
        "Brian Bruno Carlos Charles Christian Christopher Claude Daniel David Dennis Diego Dieter Donald Douglas Edward Emil Enrique "
        "Eric Ethan Etienne Fabian Felipe Felix Fernando Finn Florian Francisco Frank François Friedrich Fritz Gary Georg George "
        "Gerald Gerhard Gregory Guillaume Günter Hans Harry Heinrich Helmut Henri Henry Hugo Ian Ignacio Jack Jacob James Jan Jason "
        "Javier Jean Jeffrey Jeremy Joachim Johannes John Jonas Jonathan Jorge Joseph Joshua José Juan Jules Julian Julien Justin "
        "Jürgen Karl Kenneth Kevin Klaus Larry Leon Liam Louis Lucas Luis Lukas Manuel Marc Marcel Marco Mario Mark Markus Martin "
        "Matthew Matthias Max Maximilian Michael Miguel Nathan Nicholas Nicolas Noah Oliver Olivier Oscar Otto Pablo Patrick Paul "
        "Pedro Peter Philip Philipp Philippe Pierre Rafael Ralf Raymond Ricardo Richard Robert Roger Ronald Ryan Samuel Scott "
        "Sebastian Sergio Simon Stefan Stephen Steven Theodore Thomas Tim Timothy Tobias Tom Tyler Victor Vincent Walter Werner "
        "William Wolfgang Xavier"
    ),
    "cyrillic_female": (
        "Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена Елизавета "
        "Зоя Инна Ирина Карина Кристина Ксения Лариса Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса "
        "Светлана София Тамара Татьяна Юлия Яна"
    ),
    "cyrillic_male": (
        "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Владимир Владислав Вячеслав Геннадий Георгий "
        "Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел "
        "Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Ярослав"
    ),
    "latin_surname": "Becker Bernard Brown Diaz Dubois Fischer Garcia Hall Jones Keller Lambert Lopez Martinez Moreau Navarro Schmidt Smith Taylor Walker Weber",
    "cyrillic_surname": "Белов Волков Зайцев Козлов Кузнецов Лебедев Морозов Новиков Орлов Соколов",
    "cyrillic_surname_female": "Белова Волкова Зайцева Козлова Кузнецова Лебедева Морозова Новикова Орлова Соколова",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Sr Sra Señor Señora"

#: How keys of common services start; surrogates start alike.
KEY_STARTS = r"(?:A[KS]IA|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|sk-|[prs]k_(?:live|test)_|xox[a-z]-)"

#: What a secret is called in front of its value.
SECRET_NAMES = r"(?iu:password|passwd|passphrase|pwd|token|secret|api[_-]?key|passwort|kennwort|contraseña|mot de passe|пароль)|(?<!\p{L})key|Key|KEY"

#: Letters and digits are exchanged within these sets, so case and script stay.
HEXADECIMAL = ("0123456789", "abcdef", "ABCDEF")
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")


def _any(words: list[str]) -> str:
    """A pattern for any of the words that looks at the first letter once."""
    starts = sorted({x[0] for x in words})
    return "|".join(f"{start}(?:{'|'.join(x[1:] for x in words if x[0] == start)})" for start in starts)


_GIVEN = _any([name for kind in NAMES if "surname" not in kind for name in NAMES[kind].split()])
_TITLES = TITLES.replace(" ", "|")
_BETWEEN = r"(?:\p{Lu}\. )?(?:(?:van|von|de|del|di|da) )?(?:(?:der|den|la) )?"
_SURNAME = r"(?:Mc|Mac|[OD]['’])?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?!\p{L})"
_HEX = "[0-9a-fA-F]{1,4}"
_END = r"(?![\p{L}\p{N}])"

#: Patterns by kind, in order of precedence. All start where a word may start, and names with
#: a capital: most places of a text are dismissed at a glance.
PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "address": r"(?<!\.)(?:\d{1,3}\.){3}\d{1,3}(?![\p{N}]|\.\d)",
    "address_v6": rf"(?={_HEX}:)(?=[a-fA-F:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,6}})?)(?![\p{{L}}\p{{N}}:])",
    "key": rf"(?=[A-Zeghnprsx]){KEY_STARTS}[\w-]{{16,}}(?:\.[\w-]+)*",
    "named_secret": rf"(?<=[:=][\"' ]{{0,2}}|\bis )(?<=(?:{SECRET_NAMES})[\"']? ?(?:[:=]|is) ?[\"']?)(?=[^\s\"'<>,;]*\d)[^\s\"'<>,;]{{5,}}[^\s\"'<>,;.:!?)]",
    "phone": r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?![\p{L}\p{N}])|\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "national_phone": (
        r"(?<!-)(?:(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .-]?\d\d){4}|0\d{1,4}[ /-]\d{3,4}[ -]\d{3,5}"
        r"|0\d{1,4}[ /-]\d{5,9}|8[ -]?\(?\d{3}\)?[ -]?\d{3}-\d\d-\d\d)(?![\p{L}\p{N}]|[ -]\d)"
    ),
    "secret": r"(?=[a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{24,}(?![\p{L}\p{N}])",
    "encoded_secret": rf"(?<![/.])(?=[A-Za-z0-9+/]{{32}})(?=[A-Za-z+/]*\d)(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{{32,}}={{0,2}}{_END}",
    "number": r"(?<!-)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4}|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7})(?![\p{L}\p{N}])",
    "name": (
        rf"(?=\p{{Lu}})(?:(?:{_GIVEN})(?= {_BETWEEN}\p{{Lu}}[\p{{L}}'’])"
        rf"|(?<=(?<!\p{{L}})(?:(?:{_GIVEN}) {_BETWEEN}|(?:{_GIVEN}|{_TITLES})\.? )){_SURNAME})"
    ),
}
PATTERN = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"

#: Kinds told from the entity alone; what is left are given names and surnames.
_FORMS = {"email": "@", "address": r"^(\d{1,3}\.){3}\d{1,3}$", "address_v6": r"^[0-9a-fA-F]+:[0-9a-fA-F]*:[0-9a-fA-F:]*$", "key": f"^{KEY_STARTS}", "phone": r"^[+(]|^0[\d ./-]+$", "secret": "^[0-9a-fA-F]{24,}$", "number": r"\d"}


def entities(text: Column) -> Column:
    """The entities of a text in order, repeated where they are repeated."""
    return F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))


def _draw(seed: Column, place: Column | int, size: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(place)), F.lit(size)).cast("int")


def _scrambled(text: Column, seed: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """The text with each letter and digit exchanged for one of its alphabet."""

    def exchanged(letter: Column, place: Column) -> Column:
        choices = [(F.instr(F.lit(x), letter) > 0, F.substring(F.lit(x), _draw(seed, place, len(x)) + 1, F.lit(1))) for x in alphabets]
        return reduce(lambda rest, choice: F.when(*choice).otherwise(rest), choices, letter)

    return F.array_join(F.transform(F.split(text, ""), exchanged), "")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The entity's replacement at an attempt. Names grow by a hyphenated part with each."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), entity, attempt.cast("string")), 256)
    parts = F.split(entity, "@")
    domain, ending = F.substring_index(parts[1], ".", 1), F.regexp_extract(parts[1], r"(\..*)$", 1)
    email = F.concat(_scrambled(parts[0], seed), F.lit("@"), _scrambled(domain, F.sha2(F.concat(F.lit(key), parts[1]), 256)), ending)
    address = F.concat_ws(".", F.lit("10"), *(_draw(seed, place, 256).cast("string") for place in range(3)))
    address_v6 = F.concat(F.lit("fd"), F.substring(seed, 1, 2), *(F.concat(F.lit(":"), F.substring(seed, 4 * place, 4)) for place in range(1, 8)))
    start = F.regexp_extract(entity, f"^{KEY_STARTS}", 0)
    service_key = F.concat(start, _scrambled(F.substring(entity, F.length(start) + 1, F.length(entity)), seed))
    country = F.regexp_extract(entity, r"^(\+\d{1,3}(?=[ (-])|0)?", 0)
    phone = F.concat(country, _scrambled(F.substring(entity, F.length(country) + 1, F.length(entity)), seed))

    def name(kind: str) -> Column:
        pool = F.array_remove(F.split(F.lit(NAMES[kind]), " "), entity)
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda place: F.get(pool, _draw(seed, place, F.size(pool)))), "-")

    cyrillic = entity.rlike(r"^\p{IsCyrillic}")
    names = F.when(cyrillic & entity.rlike("(ова|ева|ина|ая)$"), name("cyrillic_surname_female")).when(cyrillic, name("cyrillic_surname")).otherwise(name("latin_surname"))
    for kind in NAMES:
        if "surname" not in kind:
            names = F.when(F.array_contains(F.split(F.lit(NAMES[kind]), " "), entity), name(kind)).otherwise(names)
    return (
        F.when(entity.rlike(_FORMS["email"]), email).when(entity.rlike(_FORMS["address"]), address)
        .when(entity.rlike(_FORMS["address_v6"]), address_v6).when(entity.rlike(_FORMS["key"]), service_key)
        .when(entity.rlike(_FORMS["phone"]), phone).when(entity.rlike(_FORMS["secret"]), _scrambled(entity, seed, HEXADECIMAL))
        .when(entity.rlike(_FORMS["number"]), _scrambled(entity, seed)).otherwise(names)
    )


def dictionary(found: DataFrame, key: str) -> DataFrame:
    """A surrogate for each different ``entity``: no two share one, and none is an entity itself."""
    known = found.select("entity").distinct().withColumn("attempt", F.lit(0))
    while True:
        known = known.withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt"))).checkpoint()
        # Per surrogate, the entity of the fewest attempts keeps it; real entities keep their own names.
        claims = known.select("surrogate", F.struct("attempt", "entity").alias("claim"))
        real = known.select(F.col("entity").alias("surrogate"), F.struct(F.lit(-1).alias("attempt"), F.lit("").alias("entity")).alias("claim"))
        owners = claims.union(real).groupBy("surrogate").agg(F.min("claim").alias("owner"), F.count("*").alias("claims")).filter("claims > 1")
        losers = claims.join(owners, "surrogate").filter("claim != owner").select("claim.entity").withColumn("lost", F.lit(1)).checkpoint()
        if losers.isEmpty():
            return known.select("entity", "surrogate")
        known = known.join(losers, "entity", "left").select("entity", (F.col("attempt") + F.coalesce("lost", F.lit(0))).alias("attempt"))


def replace(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) with surrogates in ``text``, and ``n_entities`` last.

    Null texts stay null and have no entities; repeated rows are rewritten alike, and null
    ids are no hindrance; a column named ``n_entities`` is replaced; all other text and
    columns stay as they were.
    """
    docs = docs.drop("n_entities")
    columns = docs.columns
    # An outer explode: for an inner one, the optimizer would search each text once more to filter it.
    mentions = docs.select(F.col("doc_id").alias("__doc"), F.explode_outer(F.array_distinct(entities(F.col("text")))).alias("entity"))
    mentions = mentions.filter("entity IS NOT NULL").distinct().checkpoint()
    pairs = mentions.join(dictionary(mentions, key), "entity").groupBy("__doc")
    maps = pairs.agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("__surrogates"))
    found = entities(F.col("text"))
    new = F.concat(F.transform(found, lambda x: F.element_at("__surrogates", x)), F.array(F.lit("")))
    text = F.array_join(F.zip_with(F.split("text", PATTERN, -1), new, lambda kept, put: F.concat(kept, put)), "")
    joined = docs.join(maps, F.col("doc_id").eqNullSafe(F.col("__doc")), "left")
    count = F.when(F.col("__surrogates").isNull(), 0).otherwise(F.size(found)).alias("n_entities")
    text = F.when(F.col("__surrogates").isNull(), F.col("text")).otherwise(text).alias("text")
    return joined.select(*(text if x == "text" else F.col(f"`{x}`") for x in columns), count)
