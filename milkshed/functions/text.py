"""SQL expressions that format labels and numbers for reports."""


def replace_first(text: str, old: str, new: str) -> str:
    """Replace only the first occurrence; ``old`` and ``new`` are SQL expressions too."""
    position = f"instr({text}, {old})"
    return (
        f"IF({position} > 0, overlay({text}, {new}, {position}, length({old})), {text})"
    )


def format_percent(fraction: str, decimals: int, suffix: str) -> str:
    """Format a rounded percentage, such as ``-1.5%``, without trailing zeros or negative zero."""
    digits = _strip_trailing_zeros(
        f"format_string('%.{decimals}f', 100 * ({fraction}))"
    )
    return f"IF(({fraction}) IS NULL, NULL, regexp_replace({digits}, '^-0$', '0') || '{suffix}')"


def to_decimal_comma(text: str) -> str:
    """Losslessly reformat a stringified double with a decimal comma and no scientific notation."""
    exponent = f"int(substring_index({text}, 'E', -1))"
    leading_zeros = f"'0,' || repeat('0', -1 - {exponent}) || '$1$2'"
    expanded_small = rf"regexp_replace({text}, r'(\d)\.(\d*?)0?E.*', {leading_zeros})"
    padded = f"replace(substring_index({text}, 'E', 1), '.') || repeat('0', {exponent})"
    expanded_large = _strip_trailing_zeros(
        f"overlay({padded}, '.', instr({text}, '.') + {exponent}, 0)"
    )
    return f"""CASE
        WHEN endswith({text}, '.0') THEN substring_index({text}, '.', 1)
        WHEN NOT contains({text}, 'E') THEN replace({text}, '.', ',')
        WHEN contains({text}, 'E-') THEN {expanded_small}
        ELSE replace({expanded_large}, '.', ',') END"""


def from_decimal_comma(text: str) -> str:
    return f"double(replace({text}, ',', '.'))"


def _strip_trailing_zeros(decimal_text: str) -> str:
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {decimal_text}))"
