"""Order validation rules: accepted spellings, valid ranges and age bands."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from tidytill.functions.dates import DATE_FORMATS, is_valid_date_format
from tidytill.operators.dictionary import Dictionary, InlineDictionary
from tidytill.runtime.filesystem import InputError

# Placeholder customer id shared by all guest checkouts. It does not represent a single customer.
GUEST_ACCOUNT = "CUS000000000"

# Inclusive (min, max) bounds for each numeric field.
VALID_RANGES = {
    "age": (18, 70),
    "quantity": (1, 10),
    "unit_price": (100, 15000),
    "discount_pct": (0, 40),
    "rating": (1, 5),
}

# Inclusive (min, max) bounds for each age group.
AGE_BANDS = ((18, 24), (25, 34), (35, 44), (45, 54), (55, 70))

# These fields are never imputed; an order missing any of them is rejected.
REQUIRED_FIELDS = ("order_id", "customer_id", "order_date", "signup_date")

# Maps each supported city to its state.
_CITY_STATES = {
    "Delhi": "Delhi",
    "Mumbai": "Maharashtra",
    "Bengaluru": "Karnataka",
    "Hyderabad": "Telangana",
    "Pune": "Maharashtra",
    "Jaipur": "Rajasthan",
    "Kolkata": "West Bengal",
    "Chennai": "Tamil Nadu",
    "Lucknow": "Uttar Pradesh",
    "Ahmedabad": "Gujarat",
}

# Canonical labels for each field, with their accepted lowercase spellings.
_LABELS = {
    "gender": {"Male": ["male", "m"], "Female": ["female", "f"]},
    "city": {
        "Delhi": ["delhi", "new delhi"],
        "Mumbai": ["mumbai"],
        "Bengaluru": ["bengaluru", "bangalore"],
        "Hyderabad": ["hyderabad"],
        "Pune": ["pune"],
        "Jaipur": ["jaipur"],
        "Kolkata": ["kolkata", "calcutta"],
        "Chennai": ["chennai"],
        "Lucknow": ["lucknow"],
        "Ahmedabad": ["ahmedabad"],
    },
    "state": {
        "Delhi": ["delhi"],
        "Maharashtra": ["maharashtra", "maharastra"],
        "Karnataka": ["karnataka"],
        "Telangana": ["telangana"],
        "Rajasthan": ["rajasthan"],
        "West Bengal": ["west bengal"],
        "Tamil Nadu": ["tamil nadu"],
        "Uttar Pradesh": ["uttar pradesh"],
        "Gujarat": ["gujarat"],
    },
    "customer_tier": {"Silver": ["silver"], "Gold": ["gold"], "Platinum": ["platinum"]},
    "product_category": {
        "Electronics": ["electronics"],
        "Fashion": ["fashion"],
        "Home & Kitchen": ["home & kitchen"],
        "Beauty": ["beauty"],
        "Grocery": ["grocery"],
    },
    "payment_method": {
        "UPI": ["upi"],
        "Credit Card": ["credit card"],
        "Debit Card": ["debit card"],
        "Wallet": ["wallet"],
        "Cash on Delivery": ["cash on delivery", "cod"],
    },
    "channel": {"App": ["app"], "Website": ["website"], "Store": ["store"]},
    "returned": {
        "1": ["yes", "y", "returned", "1", "true"],
        "0": ["no", "n", "kept", "0", "false"],
    },
}

# Maps each label field to a lookup from lowercase spelling to canonical label.
Spellings = Mapping[str, Dictionary]


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and date formats used for cleaning."""

    spellings: Spellings
    city_states: Dictionary
    date_layouts: Sequence[str] = DATE_FORMATS

    def with_date_layouts(self, formats: Sequence[str]) -> "Vocabulary":
        """Return a copy with additional date formats, tried after the existing ones."""
        if invalid_formats := [fmt for fmt in formats if not is_valid_date_format(fmt)]:
            raise InputError(f"Not a date layout: {', '.join(invalid_formats)}")
        return replace(self, date_layouts=(*self.date_layouts, *formats))


DEFAULT_VOCABULARY = Vocabulary(
    spellings={
        name: InlineDictionary(
            {alias: label for label, aliases in labels.items() for alias in aliases}
        )
        for name, labels in _LABELS.items()
    },
    city_states=InlineDictionary(_CITY_STATES),
)
