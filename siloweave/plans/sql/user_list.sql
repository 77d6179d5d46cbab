SELECT organization_id,
       id AS user_id,
       name AS username,
       role AS user_role,
       language_id AS language,
       creation_date,
       is_adminisrator AS admin,
       active,
       create_research_group AS create_rg,
       varieties,
       installation_id
FROM app_users
