"""Word lists for distinguishing person names from other capitalised words."""

# Common given names in several languages, excluding those that are also ordinary words.
GIVEN_NAMES = """
    adam ahmed aisha alberto alejandro alexander alexandra ali alice amanda amy ana andrea andreas
    andrew angela anna anne anthony antoine antonio ashley barbara benjamin brian camille carlos
    carmen caroline catherine charles charlotte christina christine christopher claire claudia
    daniel david deborah diego dmitri donald edward elena elizabeth emily emma eric eva fatima
    fernando francesco francisco gabriel george giovanni giulia giuseppe hannah hans helen henry
    hiroshi isabel isabelle ivan jacob jacques james jane jason javier jean jeffrey jennifer jessica
    john jonathan jorge jose joseph joshua juan julia julie karen karl katarzyna katherine kenneth
    kevin klaus laura linda lisa louis lucas lucia luis lukas manuel marco margaret maria marie
    marta martin mary matthew melissa michael michelle miguel mohammed monika nancy natalia
    nicholas nicolas nicole olga oliver olivia omar pablo patricia patrick paul pedro peter petra
    philippe pierre piotr priya rachel rahul rebecca richard robert ryan samuel sandra sara sarah
    sergei simon sofia sophie stefan stephanie stephen steven susan thomas timothy ursula victoria
    wei william wolfgang yuki
""".split()

# Nouns in the names of places, organisations and roles.
NON_PERSON_NOUNS = """
    academy agency airport association avenue bank board bridge center centre church city club
    college committee company corporation council county customer department desk division
    foundation group hospital hotel inc institute island lake lane library ltd madam manager market
    ministry museum office park river road sales school service services sir society square states
    station street support team university valley
""".split()
