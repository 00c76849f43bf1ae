"""Public reference data, used when the data folder has no ``ref_state`` or ``ref_sector`` table."""

# FIPS code, postal abbreviation and name of the US states, the federal district and the territories.
US_STATES = (
    ("01", "AL", "Alabama"),
    ("02", "AK", "Alaska"),
    ("04", "AZ", "Arizona"),
    ("05", "AR", "Arkansas"),
    ("06", "CA", "California"),
    ("08", "CO", "Colorado"),
    ("09", "CT", "Connecticut"),
    ("10", "DE", "Delaware"),
    ("11", "DC", "District of Columbia"),
    ("12", "FL", "Florida"),
    ("13", "GA", "Georgia"),
    ("15", "HI", "Hawaii"),
    ("16", "ID", "Idaho"),
    ("17", "IL", "Illinois"),
    ("18", "IN", "Indiana"),
    ("19", "IA", "Iowa"),
    ("20", "KS", "Kansas"),
    ("21", "KY", "Kentucky"),
    ("22", "LA", "Louisiana"),
    ("23", "ME", "Maine"),
    ("24", "MD", "Maryland"),
    ("25", "MA", "Massachusetts"),
    ("26", "MI", "Michigan"),
    ("27", "MN", "Minnesota"),
    ("28", "MS", "Mississippi"),
    ("29", "MO", "Missouri"),
    ("30", "MT", "Montana"),
    ("31", "NE", "Nebraska"),
    ("32", "NV", "Nevada"),
    ("33", "NH", "New Hampshire"),
    ("34", "NJ", "New Jersey"),
    ("35", "NM", "New Mexico"),
    ("36", "NY", "New York"),
    ("37", "NC", "North Carolina"),
    ("38", "ND", "North Dakota"),
    ("39", "OH", "Ohio"),
    ("40", "OK", "Oklahoma"),
    ("41", "OR", "Oregon"),
    ("42", "PA", "Pennsylvania"),
    ("44", "RI", "Rhode Island"),
    ("45", "SC", "South Carolina"),
    ("46", "SD", "South Dakota"),
    ("47", "TN", "Tennessee"),
    ("48", "TX", "Texas"),
    ("49", "UT", "Utah"),
    ("50", "VT", "Vermont"),
    ("51", "VA", "Virginia"),
    ("53", "WA", "Washington"),
    ("54", "WV", "West Virginia"),
    ("55", "WI", "Wisconsin"),
    ("56", "WY", "Wyoming"),
    ("60", "AS", "American Samoa"),
    ("66", "GU", "Guam"),
    ("69", "MP", "Northern Mariana Islands"),
    ("72", "PR", "Puerto Rico"),
    ("78", "VI", "U.S. Virgin Islands"),
)

# The private NAICS sectors: census code, NAICS code, name, and whether it is a core small-business sector.
NAICS_SECTORS = (
    ("11", "11", "Agriculture, Forestry, Fishing and Hunting", False),
    ("21", "21", "Mining, Quarrying, and Oil and Gas Extraction", False),
    ("22", "22", "Utilities", False),
    ("23", "23", "Construction", True),
    ("31_33", "31-33", "Manufacturing", True),
    ("42", "42", "Wholesale Trade", True),
    ("44_45", "44-45", "Retail Trade", True),
    ("48_49", "48-49", "Transportation and Warehousing", True),
    ("51", "51", "Information", True),
    ("52", "52", "Finance and Insurance", True),
    ("53", "53", "Real Estate and Rental and Leasing", True),
    ("54", "54", "Professional, Scientific, and Technical Services", True),
    ("55", "55", "Management of Companies and Enterprises", True),
    ("56", "56", "Administrative and Support and Waste Management", True),
    ("61", "61", "Educational Services", True),
    ("62", "62", "Health Care and Social Assistance", True),
    ("71", "71", "Arts, Entertainment, and Recreation", True),
    ("72", "72", "Accommodation and Food Services", True),
    ("81", "81", "Other Services", True),
)
