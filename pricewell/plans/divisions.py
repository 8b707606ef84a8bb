"""The fourteen spending divisions: code and published name.

'overall' is the all-items series published beside the divisions, not a sum
of them.
"""

DIVISIONS = [
    ("overall", "Overall CPI"),
    ("01", "Food & Beverages"),
    ("02", "Alcoholic Beverages & Tobacco"),
    ("03", "Clothing & Footwear"),
    ("04", "Housing, Water, Electricity, Gas & Other Fuels"),
    ("05", "Furnishings & Household Maintenance"),
    ("06", "Health"),
    ("07", "Transport"),
    ("08", "Information & Communication"),
    ("09", "Recreation, Sport & Culture"),
    ("10", "Education"),
    ("11", "Restaurant & Accommodation Services"),
    ("12", "Insurance & Financial Services"),
    ("13", "Personal Care & Miscellaneous"),
]
DIVISION_CODES = [code for code, _ in DIVISIONS]
