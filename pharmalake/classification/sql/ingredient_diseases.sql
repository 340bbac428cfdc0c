SELECT DISTINCT m.rxcui AS via_ingredient_rxcui, m.name AS via_ingredient_name, m.tty AS via_ingredient_tty,
       m.rela, m.rela_source, m.class_id, m.class_name, m.class_type,
       x.ui AS disease_id, x.root_source AS disease_source, x.name AS disease_name
FROM class_memberships m
JOIN disease_crosswalk x ON x.mesh_code = m.class_id AND x.obsolete = false
WHERE m.tty IN ('IN', 'MIN', 'PIN')
