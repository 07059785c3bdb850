"""Browser and operating-system families of a user-agent string.

Each rule set is an ordered list of (regular expression, family); the first
expression found anywhere in the string (case-sensitive) gives the family,
and no match, empty text or NULL gives 'Other'. The rules compile to one
CASE expression, so labelling stays in Spark's generated code instead of a
per-row Python parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.schema import OTHER

# Browser families in match order: crawlers first, then browsers whose
# strings imitate others (Edge and Opera carry Chrome/, Chrome carries Safari/).
BROWSER_RULES: tuple[tuple[str, str], ...] = (
    ("facebookexternalhit", "FacebookBot"),
    ("Googlebot", "Googlebot"),
    ("bingbot", "bingbot"),
    ("Edg(e|A|iOS)?/", "Edge"),
    ("OPR/", "Opera"),
    ("SamsungBrowser/", "Samsung Internet"),
    ("GSA/", "Google"),
    ("CriOS/", "Chrome Mobile iOS"),
    ("FxiOS/", "Firefox iOS"),
    ("Mobile.*Firefox/", "Firefox Mobile"),
    ("Firefox/", "Firefox"),
    ("; wv[)].*Chrome/", "Chrome Mobile WebView"),
    ("Chrome/.* Mobile", "Chrome Mobile"),
    ("Chrome/", "Chrome"),
    ("(iPhone|iPad|iPod).*Safari/", "Mobile Safari"),
    ("Version/.*Safari/", "Safari"),
    ("MSIE |Trident/", "IE"),
)

# Operating-system families in match order: iPhone strings also say
# 'Mac OS X' and Android strings also say 'Linux'.
OS_RULES: tuple[tuple[str, str], ...] = (
    ("Windows", "Windows"),
    ("Android", "Android"),
    ("iPhone|iPad|iPod", "iOS"),
    ("CrOS", "Chrome OS"),
    ("Mac OS X", "Mac OS X"),
    ("Linux", "Linux"),
)


def family(user_agent: Column, rules: Sequence[tuple[str, str]], default: str = OTHER) -> Column:
    """The family of the first rule whose expression occurs in the string."""
    if not rules:
        return F.lit(default)
    pattern, name = rules[0]
    chain = F.when(user_agent.rlike(pattern), F.lit(name))
    for pattern, name in rules[1:]:
        chain = chain.when(user_agent.rlike(pattern), F.lit(name))
    return chain.otherwise(F.lit(default))


def browser_family(user_agent: Column, rules: Sequence[tuple[str, str]] = BROWSER_RULES) -> Column:
    """Browser family of a user agent; never NULL."""
    return family(user_agent, rules)


def os_family(user_agent: Column, rules: Sequence[tuple[str, str]] = OS_RULES) -> Column:
    """Operating-system family of a user agent; never NULL."""
    return family(user_agent, rules)
