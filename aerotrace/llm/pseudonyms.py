"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is found by its form and then validated: check digits of payment
cards and IBANs, octets of IP addresses, area codes of phone numbers, the
calendar. A valid value is one of a known number of values of its form. It is
replaced by another one of them through a keyed Feistel network, which is a
permutation: equal values get equal pseudonyms in all documents, different
values different ones, and the pseudonym is as valid and as long as the value.
Who has the key can reverse it.

Values that fail their validation are left alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerotrace.llm.text_batches import text_slices

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

FORMS = re.compile(r"""
    (?P<email> (?<![A-Za-z0-9._+-]) [A-Za-z0-9._+-]++ @ (?:[A-Za-z0-9-]+\.)+ [A-Za-z]{2,} )
  | (?<![A-Za-z0-9]) (?<![0-9]\.) (?:
      (?P<iban> [A-Z]{2} [0-9]{2} (?:[ ]?[A-Z0-9]{4}){2,7} (?:[ ]?[A-Z0-9]{1,3})? )
    | (?P<ip>   [0-9]{1,3} (?:\.[0-9]{1,3}){3} (?!\.[0-9]) )
    | (?P<date> [0-9]{4}(?P<d1>[-/.])[0-9]{2}(?P=d1)[0-9]{2} | [0-9]{1,2}(?P<d2>[-/.])[0-9]{1,2}(?P=d2)[0-9]{4} )
    | (?P<ssn>  [0-9]{3}-[0-9]{2}-[0-9]{4} )
    | (?P<card> [0-9]{13,19} | [0-9]{4}(?P<c1>[ -])[0-9]{4}(?P=c1)[0-9]{4}(?P=c1)[0-9]{4}
              | [0-9]{4}(?P<c2>[ -])[0-9]{6}(?P=c2)[0-9]{5} )
    | (?P<phone> (?:\+?1[ .-]?)? (?:\([0-9]{3}\)[ ]? | [0-9]{3}[ .-]) [0-9]{3}[ .-] [0-9]{4}
              | \+1[0-9]{10} )
    | (?P<abroad> \+[2-9][0-9]{0,2} (?:[ .-]?(?:\([0-9]{1,4}\)|[0-9]{2,})){1,6} )
    ) (?![A-Za-z0-9])""", re.VERBOSE)


class Pseudonyms:
    """Keyed permutations of the values of each form."""

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def _other(self, value: int, size: int, form: str,
               valid: Callable[[int], bool] = lambda _: True) -> int:
        """Permute the valid numbers below ``size``, separately for each form.

        The network permutes all numbers of its width; it is applied again
        until the result is valid, which permutes the valid ones.
        """
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        tweak = f"{form}:{size}:".encode()
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                message = tweak + bytes([turn]) + right.to_bytes((half + 7) // 8, "big")
                digest = hashlib.blake2b(message, key=self.key, digest_size=64).digest()
                while len(digest) * 8 < half:
                    digest += hashlib.blake2b(digest, key=self.key, digest_size=64).digest()
                left, right = right, left ^ int.from_bytes(digest, "big") & mask
            value = left << half | right
            if value < size and valid(value):
                return value

    def _signs(self, text: str, form: str) -> str:
        """Permute the ASCII letters and digits of a text as one number; case stays."""
        places = [(i, 10 if c.isdigit() else 26) for i, c in enumerate(text) if c.isascii() and c.isalnum()]
        size, value = 1, 0
        for i, radix in places:
            size *= radix
            value = value * radix + (int(text[i]) if radix == 10 else ord(text[i].lower()) - ord("a"))
        if not places:
            return text
        out, value = list(text), self._other(value, size, form + re.sub("[a-z]", "a", re.sub("[0-9]", "0", text.lower())))
        for i, radix in reversed(places):
            value, sign = divmod(value, radix)
            new = str(sign) if radix == 10 else chr(ord("a") + sign)
            out[i] = new.upper() if text[i].isupper() else new
        return "".join(out)

    def email(self, text: str) -> str:
        """The name before the sign; the domain stays."""
        name, domain = text.split("@")
        return f"{self._signs(name, 'email')}@{domain}"

    def card(self, text: str) -> str | None:
        digits = re.sub("[^0-9]", "", text)
        if _luhn(digits) != 0:
            return None
        body = str(self._other(int(digits[:-1]), 10 ** (len(digits) - 1), "card")).zfill(len(digits) - 1)
        return _fill(text, body + str(-_luhn(body + "0") % 10))

    def iban(self, text: str) -> str | None:
        """Digits of the account; letters stay and the check digits are made anew.

        Words in capitals may follow the account, so shorter readings are tried.
        """
        while len(re.sub(" ", "", text)) >= 15:
            plain = text.replace(" ", "")
            if _mod97(plain) == 1:
                places = [i for i, c in enumerate(plain) if c.isdigit() and i > 3]
                if not places:
                    return None
                body = str(self._other(int("".join(plain[i] for i in places)), 10 ** len(places), "iban"))
                out = list(plain)
                for i, digit in zip(places, body.zfill(len(places))):
                    out[i] = digit
                out[2:4] = "00"
                out[2:4] = f"{98 - _mod97(''.join(out)):02d}"
                return _fill(text, "".join(out))
            if " " not in text:
                return None
            text = text.rpartition(" ")[0]
        return None

    def ip(self, text: str) -> str | None:
        """Another address whose octets have as many digits."""
        octets = text.split(".")
        ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
        if any(int(o) > 255 or str(int(o)) != o for o in octets):
            return None
        size, value = 1, 0
        for o in octets:
            low, count = ranges[len(o)]
            size, value = size * count, value * count + int(o) - low
        value = self._other(value, size, "ip" + "".join(str(len(o)) for o in octets))
        out = []
        for o in reversed(octets):
            low, count = ranges[len(o)]
            value, part = divmod(value, count)
            out.append(str(low + part))
        return ".".join(reversed(out))

    def date(self, text: str) -> str | None:
        """Another day from 1900 to 2099, written in the same way.

        A day and month that could be either are read as month first between
        slashes and as day first otherwise.
        """
        parts = re.split("[-/.]", text)
        if len(parts[0]) == 4:
            order = (0, 1, 2)
        else:
            order = (2, 0, 1) if "/" in text and int(parts[0]) <= 12 else (2, 1, 0)
        try:
            day = date(*(int(parts[i]) for i in order))
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None

        def written(number: int) -> str:
            other = FIRST_DAY + timedelta(number)
            fields = [0, 0, 0]
            for i, field in zip(order, (other.year, other.month, other.day)):
                fields[i] = field
            return "|".join(str(f).zfill(len(p)) for f, p in zip(fields, parts))

        def fits(number: int) -> bool:
            shown = written(number).split("|")
            same_reading = order != (2, 0, 1) and "/" in text and len(parts[0]) < 4 and int(shown[0]) <= 12
            return [len(s) for s in shown] == [len(p) for p in parts] and not same_reading

        number = self._other((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1,
                             f"date{order}{[len(p) for p in parts]}{'/' in text}", fits)
        return _fill(text, written(number).replace("|", ""))

    def ssn(self, text: str) -> str | None:
        def valid(number: int) -> bool:
            area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0
        number = int(text.replace("-", ""))
        return _fill(text, f"{self._other(number, 10**9, 'ssn', valid):09d}") if valid(number) else None

    def phone(self, text: str) -> str | None:
        """Ten digits whose area and exchange do not start with 0 or 1, or any ten after +1.

        The country code marks a telephone number whatever its area. Numbers
        outside the numbering plan are permuted among themselves.
        """
        digits = re.sub("[^0-9]", "", text)
        country, number = digits[:-10], digits[-10:]

        def valid(n: int) -> bool:
            return n // 10**9 > 1 and n // 10**6 % 10 > 1
        if valid(int(number)):
            other = self._other(int(number), 10**10, "phone", valid)
        elif text.startswith("+"):
            other = self._other(int(number), 10**10, "phone", lambda n: not valid(n))
        else:
            return None
        return _fill(text, f"{country}{other:010d}")

    def abroad(self, text: str) -> str | None:
        """International numbers of 8 to 15 digits; the first two stay."""
        digits = re.sub("[^0-9]", "", text)
        if not 8 <= len(digits) <= 15:
            return None
        rest = self._other(int(digits[2:]), 10 ** (len(digits) - 2), "abroad" + digits[:2])
        return _fill(text, digits[:2] + str(rest).zfill(len(digits) - 2))

    def replace(self, text: str) -> str:
        """The text with all valid values replaced."""
        def other(found: re.Match) -> str:
            value = found[0]
            form = next(f for f in ("email", "iban", "ip", "date", "ssn", "card", "phone", "abroad")
                        if found[f] is not None)
            new = getattr(self, form)(value)
            return value if new is None else new + value[len(new):]
        return FORMS.sub(other, text)


def _fill(text: str, signs: str) -> str:
    """Put ``signs`` in the places of the letters and digits of ``text``."""
    rest = iter(signs)
    return "".join(next(rest) if c.isalnum() else c for c in text)


def _luhn(digits: str) -> int:
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * n, 10)) for n in numbers[1::2])) % 10


def _mod97(iban: str) -> int:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced by pseudonyms.

    Every row and every other column, whatever its name, stays as it is; so
    does a null text. Texts keep their length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch, data, offsets in text_slices(batches):
            # Every form has a digit or an at sign; most texts have neither.
            marks = np.flatnonzero(((data >= 48) & (data <= 57)) | (data == 64))
            rows = np.unique(np.searchsorted(offsets, marks, "right") - 1)
            place = batch.schema.get_field_index("text")
            texts = batch.column(place)
            if len(rows):
                mask = np.zeros(len(batch), bool)
                mask[rows] = True
                new = pa.array([names.replace(t) for t in texts.take(rows).to_pylist()], texts.type)
                texts = pc.replace_with_mask(texts, mask, new)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(run, docs.schema)
