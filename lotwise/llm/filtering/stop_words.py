"""Common stop words in English, French, German and Spanish."""

ENGLISH = """
    a an and are as at be been but by for from had has have he her his i if in is it its not of on
    or she that the their there they this to was we were which who will with would you
"""

FRENCH = """
    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous
    on ou par pas plus pour que qui sa se ses son sont sur un une vous
"""

GERMAN = """
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im
    in ist mit nach nicht oder sich sie sind und von war wie wird zu
"""

SPANISH = """
    a al como con de del el en entre es esta este ha la las le lo los más me no o para pero por que
    se sin sobre son su sus un una y ya
"""

STOP_WORDS = frozenset(f"{ENGLISH} {FRENCH} {GERMAN} {SPANISH}".split())
