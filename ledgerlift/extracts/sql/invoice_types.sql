SELECT * FROM (VALUES
    (1, 'faktura vydaná'),
    (4, 'zálohová faktura vydaná'),
    (5, 'pohledávky'),
    (8, 'opravný daňový doklad k faktuře vydané'),
    (11, 'faktura přijatá'),
    (14, 'zálohová faktura přijatá'),
    (15, 'závazky'),
    (18, 'opravný daňový doklad k faktuře přijate')
) labels(reltpfak, label)
