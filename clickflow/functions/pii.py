"""Patterns that detect personal data in text columns.

Both are Java regular expressions evaluated with ``rlike`` (find anywhere in
the value, case ignored).
"""

from __future__ import annotations

# local@domain.tld: local part of ASCII letters, digits and . _ % + -;
# domain labels of letters, digits and hyphens; a final label of 2+ letters.
# The lookbehind starts a candidate only where a run of local-part characters
# begins, so long URLs are scanned in linear time.
EMAIL_PATTERN = r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]+@(?:[a-z0-9-]+\.)+[a-z]{2,}"

# Four dot-separated numbers 0-255, not adjoined by digits or dots.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"(?<![0-9.]){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}(?![0-9.])"

# Kind, pattern and a literal every match contains (a cheap pre-check).
PII_KINDS = [("email", EMAIL_PATTERN, "@"), ("ipv4", IPV4_PATTERN, ".")]
