"""Publisher labels and school domain constants shared by all jobs."""

SCHOOL = "School"
DISTRICT = "District"
STATE = "State"
AGENCY_TYPES = (SCHOOL, DISTRICT, STATE)

ELA = "ELA"
MATH = "Math"
SUBJECTS = (ELA, MATH)
# Maps the published label of each in-scope subject to its name in the models.
SUBJECT_NAMES = {"ELA": ELA, "Mathematics": MATH}
PUBLISHED_SUBJECTS = ("ELA", "Mathematics", "Science", "History", "Composite")

GRADES = ("03", "04", "05", "06", "07", "08")
ALL_GRADES = "All"
PUBLISHED_GRADES = (*GRADES, "HS", ALL_GRADES)

ALL_STUDENTS = "All"
SUBGROUPS = (
    "Economically Disadvantaged",
    "IEP",
    "ELL",
    "Female",
    "Male",
    "Gifted",
    "Migrant",
)

# School code format: two characters for the county, four more for the district and three for the site.
COUNTY_CODE_LENGTH = 2
DISTRICT_CODE_LENGTH = 6
SITE_CODE_LENGTH = 3
SCHOOL_CODE_LENGTH = DISTRICT_CODE_LENGTH + SITE_CODE_LENGTH

# School size buckets by enrollment in grades 3 to 8. Lower bounds are inclusive.
SIZE_BOUNDS = (50, 150, 300, 600)
SIZE_LABELS = ("1) <50", "2) 50-149", "3) 150-299", "4) 300-599", "5) 600+")

# The publisher suppresses results with fewer tested students than this. The models never apply this rule themselves.
MIN_PUBLISHED_GROUP_SIZE = 10

CELL_KEY = ("school_code", "subject", "grade")
MART_KEY = ("school_code", "subject")

# A school large enough that none of its grades are ever suppressed.
SPOT_CHECK_SCHOOL = "QUILLMERE MS"
