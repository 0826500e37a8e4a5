"""Short word lists by which spans are judged to be personal data, or not."""

from dataclasses import dataclass

# Common names in English-, French-, German- and Spanish-speaking countries.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Christopher Claire Daniel David "
    "Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph "
    "Juan Julia Karen Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mary Matthew Michael Michel Mohammed "
    "Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan "
    "Thomas Ursula William Wolfgang"
)
SURNAMES = (
    "Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernández Fischer García Garcia González Jackson "
    "Johnson Jones Kim Lee López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Rodríguez "
    "Sánchez Schmidt Schneider Singh Smith Taylor Thompson Wagner Wang Weber Williams Wilson"
)

# Words indicating that a capitalised phrase names an organisation, place or work rather than a person.
NON_PERSON_WORDS = (
    "Agency Airport Association Avenue Bank Center Church City College Commons Company Corporation County Foundation "
    "Group Hospital Hotel Inc Institute Island Lake License Ltd Museum National New North Park Public River Road "
    "Saint San School Software South States Street United University West"
)

MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo yandex"
)
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way"

# Countries whose bank accounts are commonly written as an IBAN.
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"


@dataclass(frozen=True)
class Gazetteers:
    """Space-separated word lists that can be overridden for other regions."""

    given_names: str = GIVEN_NAMES
    surnames: str = SURNAMES
    not_people: str = NON_PERSON_WORDS
    mail_providers: str = MAIL_PROVIDERS
    street_types: str = STREET_TYPES
    iban_countries: str = IBAN_COUNTRIES
