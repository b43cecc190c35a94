"""SQL expressions for strict JSON parsing with Spark's variant type. Invalid input evaluates to null.

The functions take and return SQL strings because a message schema has on the order of a hundred nodes, and Spark
parses one long expression much faster than Python can build it with the Column API.
"""

# The number grammar of RFC 8259.
_PLAIN_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"
_NUMBER_PATTERN = f"{_PLAIN_NUMBER_PATTERN}(?:{_EXPONENT_PATTERN})?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Spark's parser rounds a number to a double if it has an exponent or more than 38 digits.
_LOSSY_NUMBER_PATTERN = r"-?(?:[\d.]++[eE]|[\d.]{39})"
_WRAPPED_NUMBER_PATTERN = rf'\{{"#exact":"{_NUMBER_PATTERN}"\}}'

# Spark's parser supports 1,000 nesting levels, and ``parse_json_object`` uses one for its wrapper array.
MAX_DEPTH = 999


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def parse_json_object(text: str, schema: str) -> str:
    """Parse ``text`` as ``schema`` if it is exactly one JSON object with no duplicate keys at any depth.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped
    in an array that ends with the text's own hash, which is the second element only if there is none.
    """
    parsed_wrapper = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    hash_matches = f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({text})"
    value = (
        f"CASE WHEN {hash_matches} THEN try_variant_get(sealed, '$[0]', '{schema}') END"
    )
    return rf"CASE WHEN {text} RLIKE r'\A\s*\{{' THEN transform(array({parsed_wrapper}), sealed -> {value})[0] END"


def preserve_number_precision(text: str) -> str:
    """Wrap numbers that the parser would round so ``to_long`` and ``to_double`` can read their original text."""
    prefix_pattern = (
        rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN})[-\d.]++)*+)'
    )
    wrapped = f"""regexp_replace({text}, r'{prefix_pattern}({_NUMBER_PATTERN})', r'$1{{"#exact":"$2"}}')"""
    return rf"if({text} RLIKE r':\s*+{_LOSSY_NUMBER_PATTERN}', {wrapped}, {text})"


def exceeds_max_depth(text: str) -> str:
    """Check whether bracket nesting in ``text`` exceeds ``MAX_DEPTH``, the limit of ``parse_json_object``."""
    brackets = rf"regexp_extract_all(regexp_replace({text}, r'{_STRING_PATTERN}', ''), r'[\[\]{{}}]', 0)"
    next_depth = (
        f"if(depth > {MAX_DEPTH} OR bracket IN ('[', '{{'), depth + 1, depth - 1)"
    )
    return f"aggregate({brackets}, 0, (depth, bracket) -> {next_depth}) > {MAX_DEPTH}"


def as_string(variant: str) -> str:
    """Cast a variant to string if it is a JSON string."""
    return (
        f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN string({variant}) END"
    )


def as_plain_integer(variant: str) -> str:
    """Cast a variant to bigint if it is a JSON number that has no fraction or exponent and fits in 64 bits."""
    return f"CASE WHEN schema_of_variant({variant}) = 'BIGINT' THEN try_cast({variant} AS bigint) END"


def to_long(text: str) -> str:
    """Parse a JSON number as bigint, truncating toward zero and returning null on overflow.

    Exponents are applied by shifting digits.
    """
    digits = rf"ltrim('0', replace(regexp_substr({text}, r'[\d.]+'), '.'))"
    exponent = rf"double(nvl(regexp_substr({text}, r'(?<=\d[eE])[+-]?\d+'), '0'))"
    shift = rf"{exponent} - length(regexp_extract({text}, r'\.(\d+)'))"
    integer_part = (
        f"rpad({digits}, int(least(greatest(length({digits}) + {shift}, 0), 20)), '0')"
    )
    return f"""CASE
        WHEN {_full_match_sql(text, _PLAIN_NUMBER_PATTERN)} THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {_full_match_sql(text, f"{_NUMBER_PATTERN}|{_WRAPPED_NUMBER_PATTERN}")}
            THEN try_cast(if({text} RLIKE '(?<![eE])-', '-0', '0') || {integer_part} AS bigint) END"""


def to_double(text: str) -> str:
    """Parse a JSON number, ``NaN``, ``Infinity`` or ``-Infinity`` as a double."""
    return f"""CASE
        WHEN {_full_match_sql(text, f"{_NUMBER_PATTERN}|NaN|-?Infinity")} THEN try_cast({text} AS double)
        WHEN {_full_match_sql(text, _WRAPPED_NUMBER_PATTERN)} THEN try_cast(split_part({text}, '"', 4) AS double) END"""


def to_boolean(text: str) -> str:
    """Parse ``true`` or ``false`` case-insensitively."""
    return f"CASE WHEN {_full_match_sql(text, '(?i)true|false')} THEN try_cast({text} AS boolean) END"
