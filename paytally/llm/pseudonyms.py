"""Format-preserving pseudonyms for personal data, in built-in functions only.

A validated value is numbered within the set of all valid values of its format. A Feistel network, keyed
through SHA-256, permutes that set, and the value at the new number is written in the old layout. So equal
values get equal pseudonyms in every document and different values get different ones, without a lookup
table or a shuffle. See Bellare, Ristenpart, Rogaway and Stegers, "Format-preserving encryption" (2009).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.expressions import let

_FEISTEL_ROUNDS = 10
_BASE_DATE = "1900-01-01"
# The years 1900 to 2099 have 17 x 4297 days.
_DAY_FACTORS = (17, 4297)
_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")


def _keyed_hash(key: Column, *parts: Column) -> Column:
    """60 pseudo-random bits."""
    return F.conv(
        F.substring(F.sha2(F.concat_ws(":", key, *parts), 256), 1, 15), 16, 10
    ).cast("long")


def _int_div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def feistel_permute(
    number: Column, high: Column | int, low: Column | int, key: Column
) -> Column:
    """A keyed permutation of ``0 .. high * low - 1``.

    Each pass adds a hash of one half of the number to the other half, and swaps the two.
    """
    high = F.lit(high).cast("long")
    low = F.lit(low).cast("long")

    def one_pass(state: Column, step: Column) -> Column:
        left = _int_div(state.number, state.low)
        right = state.number % state.low
        mixed = (
            left + _keyed_hash(key, state.high, state.low, step, right)
        ) % state.high
        return F.struct(
            (right * state.high + mixed).alias("number"),
            state.low.alias("high"),
            state.high.alias("low"),
        )

    start = F.struct(
        number.cast("long").alias("number"), high.alias("high"), low.alias("low")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), start, one_pass
    ).number


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permute_digits(digits: Column, key: Column) -> Column:
    """Another string of as many digits, 18 at most."""

    def permuted(own: Column) -> Column:
        count = F.length(own)
        number = feistel_permute(
            own, F.pow(10, F.floor(count / 2)), F.pow(10, F.ceil(count / 2)), key
        )
        return F.lpad(number.cast("string"), count, F.lit("0"))

    return let(digits, permuted)


def _interleave(gaps: Column, fillings: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fillings, lambda gap, filling: F.concat_ws("", gap, filling)),
        "",
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """The value with its digits replaced, one for one."""
    return _interleave(F.split(value, r"\d"), F.split(digits, ""))


def _luhn_check_digit(payload: Column) -> Column:
    """The Luhn digit that completes a string of digits."""

    def worth(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), worth),
        F.lit(0),
        lambda so_far, x: so_far + x,
    )
    return F.pmod(-total, 10).cast("string")


def _pseudonymise_card(value: Column, key: Column) -> Column:
    """The first digit, which names the network, stays, and the check digit is worked out anew."""

    def pseudonym(digits: Column) -> Column:
        is_valid = F.endswith(
            digits, _luhn_check_digit(F.left(digits, F.length(digits) - 1))
        )
        account = _permute_digits(F.substring(digits, 2, F.length(digits) - 2), key)
        number = let(
            F.concat(F.substring(digits, 1, 1), account),
            lambda own: F.concat(own, _luhn_check_digit(own)),
        )
        return F.when(
            F.length(digits).between(13, 19) & is_valid, _replace_digits(value, number)
        )

    return let(_extract_digits(value), pseudonym)


def _iban_remainder(iban: Column) -> Column:
    """The remainder by 97 of the number that an IBAN spells with its first four characters moved to the end."""
    plain = F.replace(iban, F.lit(" "))
    characters = F.split(
        F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), ""
    )
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda so_far, x: (so_far * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _pseudonymise_iban(value: Column, key: Column) -> Column:
    """The last 18 digits of the account are permuted, and the check digits are worked out anew."""
    digits = F.substr(_extract_digits(value), F.lit(3))
    account = F.concat(
        F.left(digits, F.length(digits) - 18),
        _permute_digits(F.right(digits, F.lit(18)), key),
    )
    unchecked = _replace_digits(value, F.concat(F.lit("00"), account))
    checked = let(
        unchecked,
        lambda own: F.overlay(
            own, F.format_string("%02d", 98 - _iban_remainder(own)), 3
        ),
    )
    return F.when((_iban_remainder(value) == 1) & (F.length(digits) >= 8), checked)


def _pseudonymise_phone(value: Column, key: Column) -> Column:
    """The last ten digits are permuted, so a number is linked with and without its country code."""

    def pseudonym(digits: Column) -> Column:
        kept = F.greatest(
            F.length(digits) - 10,
            F.when(value.startswith("+1"), 1).when(value.startswith("+"), 2),
        )
        own = F.substr(digits, kept + 1)
        area, exchange, line = (
            F.substring(own, *part).cast("long") for part in ((1, 3), (4, 3), (7, 4))
        )
        # North American area codes and exchanges run from 200 to 999.
        rank = feistel_permute(
            ((area - 200) * 800 + exchange - 200) * 10**4 + line, 800 * 800, 10**4, key
        )
        american = let(
            rank,
            lambda new: (_int_div(new, 800 * 10**4) + 200) * 10**7
            + new % (800 * 10**4)
            + 2 * 10**6,
        )
        is_american = digits.rlike(r"^1?[2-9]\d\d[2-9]\d{6}$") & ~value.rlike(
            r"^\+[2-9]"
        )
        permuted = F.when(is_american, american.cast("string")).otherwise(
            _permute_digits(own, key)
        )
        return _replace_digits(value, F.concat(F.left(digits, kept), permuted))

    return let(
        _extract_digits(value),
        lambda digits: F.when(F.length(digits).between(9, 15), pseudonym(digits)),
    )


def _pseudonymise_ssn(value: Column, key: Column) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99 and serials from 1 to 9999."""

    def written(rank: Column) -> Column:
        area = _int_div(rank, 99 * 9999) + 1
        area += (area >= 666).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", area, _int_div(rank, 9999) % 99 + 1, rank % 9999 + 1
        )

    area, group, serial = (
        F.substring(value, *part).cast("long") for part in ((1, 3), (5, 2), (8, 4))
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1
    return F.when(is_valid, let(feistel_permute(rank, 898 * 99, 9999, key), written))


def _pseudonymise_ip_address(value: Column, key: Column) -> Column:
    """Each octet keeps its number of digits: it stays within 0 to 9, 10 to 99 or 100 to 255."""

    def ranged(octet: Column) -> Column:
        least, size = (
            F.element_at(F.lit(values), F.length(octet))
            for values in ([0, 10, 100], [10, 90, 156])
        )
        return F.struct(
            (octet.cast("long") - least).alias("rank"),
            least.alias("least"),
            size.alias("size"),
        )

    def pseudonym(octets: Column) -> Column:
        a, b, c, d = parts = [octets[place] for place in range(4)]
        units = [b.size * c.size * d.size, c.size * d.size, d.size, F.lit(1)]

        def written(rank: Column) -> Column:
            return F.concat_ws(
                ".",
                *(
                    _int_div(rank, unit) % own.size + own.least
                    for own, unit in zip(parts, units)
                ),
            )

        rank = sum(own.rank * unit for own, unit in zip(parts, units))
        is_valid = F.forall(octets, lambda octet: octet.rank.between(0, octet.size - 1))
        return F.when(
            is_valid,
            let(feistel_permute(rank, a.size * b.size, c.size * d.size, key), written),
        )

    return let(F.transform(F.split(value, r"\."), ranged), pseudonym)


def _pseudonymise_date(value: Column, key: Column) -> Column:
    """A day has the same pseudonym in every layout. An ambiguous date is read with the month first."""

    def in_layout(layout: str) -> Column:
        fields = {"yyyy": F.year, "MM": F.month, "dd": F.day}
        parts = (
            F.substring(value, layout.index(field) + 1, len(field)) for field in fields
        )
        has_layout = F.translate(value, "0123456789", "#" * 10) == layout.translate(
            str.maketrans("yMd", "###")
        )
        day = F.when(has_layout, F.concat_ws("-", *parts).try_cast("date"))
        first_day = F.lit(_BASE_DATE).cast("date")
        moved = F.date_add(
            first_day,
            feistel_permute(F.datediff(day, first_day), *_DAY_FACTORS, key).cast("int"),
        )
        template = (
            layout.replace("dd", "%3$02d")
            .replace("MM", "%2$02d")
            .replace("yyyy", "%1$04d")
        )
        written = let(
            moved,
            lambda new: F.format_string(
                template, *(field(new) for field in fields.values())
            ),
        )
        return F.when(day.isNotNull(), written)

    return F.coalesce(*map(in_layout, _DATE_FORMATS))


def _pseudonymise_email(value: Column, key: Column) -> Column:
    """The same network over the two halves of the name: letters stay letters, and digits stay digits.

    Case, punctuation and the domain stay too. Letters outside ASCII become ASCII letters.
    """
    alphabets = F.lit(["", "0123456789", "abcdefghijklmnopqrstuvwxyz"])

    def numbered(character: Column) -> Column:
        kind = (
            F.when(character.rlike(r"\p{N}"), 1)
            .when(character.rlike(r"\p{L}"), 2)
            .otherwise(0)
        )
        rank = (F.ascii(F.lower(character)) - F.ascii(alphabets[kind])).cast("long")
        return F.struct(
            character.alias("character"),
            alphabets[kind].alias("alphabet"),
            rank.alias("rank"),
        )

    def one_pass(name: Column, step: Column) -> Column:
        def shifted(seed: Column, own: Column, place: Column) -> Column:
            rank = F.pmod(
                own.rank + _keyed_hash(seed, place),
                F.greatest(F.length(own.alphabet), F.lit(1)),
            )
            return F.when(
                (place + step) % 2 == 0, own.withField("rank", rank)
            ).otherwise(own)

        other_half = F.filter(name.rank, lambda _, place: (place + step) % 2 == 1).cast(
            "array<string>"
        )
        digest = F.sha2(
            F.concat_ws(
                ":", key, F.lower(F.substring_index(value, "@", -1)), step, other_half
            ),
            256,
        )
        return let(
            digest,
            lambda seed: F.transform(
                name, lambda own, place: shifted(seed, own, place)
            ),
        )

    def written(own: Column) -> Column:
        new = F.substring(own.alphabet, own.rank.cast("int") + 1, 1)
        in_case = F.when(own.character.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)
        return F.when(own.alphabet == "", own.character).otherwise(in_case)

    name = F.transform(
        F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("."), 0), numbered
    )
    permuted = F.aggregate(F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), name, one_pass)
    return F.concat_ws(
        "@",
        F.array_join(F.transform(permuted, written), ""),
        F.substring_index(value, "@", -1),
    )


@dataclass(frozen=True)
class PiiKind:
    """How values of a kind look, and their pseudonym under a key, which is null if validation fails."""

    pattern: str
    pseudonym: Callable[[Column, Column], Column]


_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_YEAR_PATTERN = r"(?:19|20)\d\d"

PII_KINDS = {
    "email": PiiKind(
        rf"{_EMAIL_LOCAL_CHAR}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}-]*+){{1,126}}+",
        _pseudonymise_email,
    ),
    "iban": PiiKind(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){1,6} \d{4}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": PiiKind(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "ssn": PiiKind(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ip": PiiKind(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    "date": PiiKind(
        rf"{_YEAR_PATTERN}[-/]\d\d[-/]\d\d|\d\d[./]\d\d[./]{_YEAR_PATTERN}",
        _pseudonymise_date,
    ),
    "phone": PiiKind(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}|\+[2-9](?:[ -]?\(?\d\)?){7,13}[ -]?\d",
        _pseudonymise_phone,
    ),
}

# A number must not be a part of a longer word or number, but a date may run on into a time.
_NUMERIC_PII_PATTERN = "|".join(
    kind.pattern for name, kind in PII_KINDS.items() if name != "email"
)
_PII_PATTERN = (
    rf"(?<!{_EMAIL_LOCAL_CHAR}){PII_KINDS['email'].pattern}"
    rf"|(?=[\d(+A-Z])(?<![A-Za-z\d])(?<!\d\.)(?:{_NUMERIC_PII_PATTERN})(?=T\d|(?![A-Za-z\d]|\.\d))"
)


def _pseudonymise_value(value: Column, key: str) -> Column:
    """The kind of a value and its pseudonym."""
    choice = F
    for name, kind in PII_KINDS.items():
        pseudonym = kind.pseudonym(value, F.lit(f"{key}:{name}"))
        found = F.struct(
            F.lit(name).alias("kind"),
            value.alias("original"),
            pseudonym.alias("pseudonym"),
        )
        choice = choice.when(value.rlike(f"^(?:{kind.pattern})$"), found)
    return choice


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``, and add ``pii_kinds``, the kind of each replaced value in order.

    The kinds are those of ``KINDS``. A look-alike that fails validation, such as a wrong check digit or the
    30th of February, stays as it is. Every text keeps its length. A null text stays null, with no kinds.
    Repeated rows get equal results, an empty table gives no rows, and a result replaces a column of its name.

    Whoever has ``key`` can reverse the pseudonyms. It is a literal of the query plan, so guard the event
    logs as you guard the key.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    text = F.col("text")

    def rewritten(found: Column) -> Column:
        fillings = F.transform(
            found, lambda value: F.coalesce(value.pseudonym, value.original)
        )
        kinds = F.filter(found, lambda value: value.pseudonym.isNotNull()).kind
        new_text = F.when(
            F.size(kinds) > 0, _interleave(F.split(text, _PII_PATTERN), fillings)
        ).otherwise(text)
        return F.struct(new_text.alias("text"), kinds.alias("kinds"))

    found = F.transform(
        F.regexp_extract_all(text, F.lit(_PII_PATTERN), 0),
        lambda value: _pseudonymise_value(value, key),
    )
    untouched = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    both = docs.withColumn(
        "pii_kinds",
        F.when(text.rlike("[0-9@]"), let(found, rewritten)).otherwise(untouched),
    )
    return both.withColumns(
        {"text": F.col("pii_kinds.text"), "pii_kinds": F.col("pii_kinds.kinds")}
    )
