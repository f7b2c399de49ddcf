"""User-facing text for the triage board, in Portuguese, the staff's working language."""

HIGH_PRIORITY = "Prioridade alta"
ATTENTION = "Atenção"
MONITOR = "Monitorar"
NO_NAME = "sem nome"

# The suggested action for each status.
ACTIONS = {
    HIGH_PRIORITY: "Atender nesta semana e abrir um plano individual com toda a equipe.",
    ATTENTION: "Conversar com os professores e rever os indicadores no próximo mês.",
    MONITOR: "Seguir o calendário normal de avaliações.",
}

# The display name and short description of each factor.
FACTORS = {
    "idade": (
        "Idade do aluno",
        "Idade acima da do grupo pode apontar anos repetidos ou entrada tardia.",
    ),
    "inde": ("Nota global (INDE)", "Combina todos os indicadores em uma única nota."),
    "ian": (
        "Nível adequado (IAN)",
        "Compara a fase cursada com a prevista para a idade.",
    ),
    "ida": ("Aprendizagem (IDA)", "Reúne os resultados das provas do ano."),
    "ieg": (
        "Participação (IEG)",
        "Reflete a entrega de tarefas e o envolvimento nas aulas.",
    ),
    "iaa": ("Visão de si (IAA)", "É a nota que o aluno dá a si mesmo."),
    "ips": (
        "Bem-estar (IPS)",
        "Vem da avaliação emocional e social feita pela psicologia.",
    ),
    "ipp": ("Modo de aprender (IPP)", "Vem da avaliação feita pela psicopedagogia."),
    "ipv": ("Virada (IPV)", "Estima o quanto o aluno já assumiu os próprios estudos."),
    "defasagem": (
        "Distância da fase ideal",
        "Conta as fases entre a cursada e a prevista.",
    ),
    "matematica": (
        "Nota de matemática",
        "É o resultado do ano na disciplina de matemática.",
    ),
    "portugues": (
        "Nota de português",
        "É o resultado do ano na disciplina de português.",
    ),
}
OTHER_FACTOR_HINT = "É uma das medidas que o modelo considera."

# The badge for each class of factor.
BADGES = {
    "attention": "Olhar primeiro",
    "neutral": "Como o grupo",
    "positive": "Ponto forte",
}
UNKNOWN_DIRECTION_BADGE = "Discutir em equipe"

# Explanations of a factor's value relative to the group median.
NEAR_MEDIAN = "Quase não se afasta da mediana do grupo."
BELOW_IS_BAD = "Fica abaixo da mediana do grupo; procure saber o que mudou."
ABOVE_IS_BAD = "Fica acima da mediana do grupo; reveja o percurso escolar."
BELOW_IS_GOOD = "Fica abaixo da mediana do grupo, o que aqui conta a favor."
ABOVE_IS_GOOD = "Fica acima da mediana do grupo, o que aqui conta a favor."
UNKNOWN_DIRECTION = "Afasta-se da mediana do grupo; o sentido depende do caso."
