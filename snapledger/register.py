"""Column definitions, limits and load profiles for the aircraft register."""

from dataclasses import dataclass
from typing import Literal

# Maps source column names in the published dumps to stored column names.
STORED_NAMES = {
    "immatriculation": "registration",
    "constructeur": "manufacturer",
    "modele": "type_aircraft",
    "numero_serie": "serial_number",
    "aerodrome_attache": "home_airfield",
    "proprietaire": "owner_lessor",
    "adresse_proprietaire": "owner_address",
    "locataire": "beneficiary",
    "adresse_locataire": "beneficiary_address",
    "creancier_hypotheque": "creditor",
    "adresse_creancier": "creditor_address",
    "personne_saisissante": "seizing_entity",
    "adresse_personne_saisissante": "seizing_entity_address",
}
SOURCE_COLUMNS = tuple(STORED_NAMES)
RECORD_COLUMNS = tuple(STORED_NAMES.values())
AIRFRAME_COLUMNS = ("manufacturer", "type_aircraft", "serial_number")

# Maps each party role to its name and address columns.
PARTY_ROLES = {
    "owner": ("owner_lessor", "owner_address"),
    "lessee": ("beneficiary", "beneficiary_address"),
    "creditor": ("creditor", "creditor_address"),
    "seizer": ("seizing_entity", "seizing_entity_address"),
}

MAX_LENGTH = 255
KEY_PREFIX = "registry"
LANDING_BUCKET = "register-landing"


@dataclass(frozen=True)
class Profile:
    """Settings that control how a load selects, converts and compares rows.

    folder_order: whether the latest folder is chosen by calendar date or by (month, day) as text.
    serials: whether serial numbers stay strings or are cast through a 32-bit integer.
    nulls: whether first-seen lookups use null-safe equality.
    overlong: whether a value that exceeds its column length quarantines the row or fails the load.
    empty_fields: whether an empty field in a landed file is stored as null or as an empty string.
    """

    folder_order: Literal["date", "text"] = "date"
    serials: Literal["text", "integer"] = "text"
    nulls: Literal["equal", "distinct"] = "equal"
    overlong: Literal["quarantine", "fail"] = "quarantine"
    empty_fields: Literal["null", "text"] = "null"


STANDARD = Profile()
LEGACY = Profile(folder_order="text", serials="integer", nulls="distinct")
PROFILES = {"standard": STANDARD, "legacy": LEGACY}
