"""Code tables used to decode the source systems' short codes into readable labels.

The keys are matched after trimming and upper-casing (``decode_labels``) or exactly after trimming
(``standardize_values``); anything not listed decodes to the default label.
"""

UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes.
CRM_GENDER = {"F": "Female", "M": "Male"}

# ERP gender codes (the ERP also sends the words spelled out).
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}

# ERP country aliases, compared case-sensitively; other names pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
