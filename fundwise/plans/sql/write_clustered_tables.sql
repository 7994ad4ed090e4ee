SELECT * FROM project_base
